WITH sett AS (
    SELECT transactionid AS id, createdat, 'settlement' AS type, '' AS payment_method,
           lower(internalstatus) AS status, amount AS paid_amount, amount AS source_amount,
           currency AS sourcecurrency, amount AS target_amount, currency AS targetcurrency,
           merchantid, accountid
    FROM (SELECT DISTINCT * FROM settlements WHERE starts_with(merchantid, 'PM-00CR'))),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1),
pk AS (
    SELECT *, CASE WHEN subtype = 'invoice' THEN 'invoice' WHEN subtype = 'direct' THEN 'direct'
                   WHEN subtype IS NULL AND CAST(createdat AS DATE) <= DATE '2000-01-01' THEN 'direct'
              END AS payment_method
    FROM cur WHERE starts_with(merchantid, 'PM-00CR')),
pay AS (
    SELECT id, createdat, type, payment_method, status,
           CAST(CASE WHEN payment_method = 'direct' THEN sourceamount
                     WHEN payment_method = 'invoice' AND status IN ('paid', 'credit') THEN sourceamount
                     WHEN status = 'overpaid' THEN greatest(overpaidamount, paidamount)
                     WHEN status = 'underpaid' THEN greatest(underpaidamount, paidamount)
                     ELSE 0 END AS DOUBLE) AS paid_amount,
           sourceamount AS source_amount, sourcecurrency, targetamount AS target_amount,
           targetcurrency, merchantid, accountid
    FROM pk),
mv AS (SELECT * FROM sett UNION ALL SELECT * FROM pay)
SELECT * FROM mv
