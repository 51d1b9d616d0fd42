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
mv AS (SELECT * FROM sett UNION ALL SELECT * FROM pay),
rates AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2),
docs AS (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE state = 'confirmed' AND paymentId IS NOT NULL),
marks AS (
    SELECT id, CASE WHEN lower(externalid) LIKE '%topup%' OR lower(type) LIKE '%topup%' THEN 'Topup' END AS topup_mark
    FROM addresses),
t AS (
    SELECT d.paymentId AS paymentid, m.topup_mark, d.txHash AS txhash, d.details_destinations[d.__v + 1] AS dest
    FROM docs d LEFT JOIN marks m ON d.addressId = m.id),
tx AS (
    SELECT paymentid, topup_mark, count(txhash) AS txhash_count,
           string_agg(txhash, ', ' ORDER BY txhash ASC NULLS LAST, dest ASC NULLS LAST) AS txhash,
           string_agg(dest, ', ' ORDER BY txhash ASC NULLS LAST, dest ASC NULLS LAST) AS wallet_address
    FROM t GROUP BY paymentid, topup_mark),
names AS (
    SELECT manual_name, max(registered_company_name) AS reg FROM client_names
    WHERE sourcename = 'prd-merchants' GROUP BY 1),
dim AS (
    SELECT m.id AS mid, coalesce(n.reg, m.merchantname) AS client, e.entityname AS legal_entity, r.vendor
    FROM merchants m LEFT JOIN names n ON n.manual_name = m.merchantname
    LEFT JOIN legal_entities e ON e.entityid = m.issuerentityid
    LEFT JOIN merchant_routes r ON r._sdc_source_key_id = m.id),
mart AS (
    SELECT mv.id AS paymentid, mv.createdat, lower(coalesce(tx.topup_mark, mv.type)) AS transaction_type,
           mv.payment_method AS sub_type, mv.status, mv.paid_amount AS volume, mv.sourcecurrency AS volume_currency,
           mv.paid_amount * r.rate AS volume_gbp, mv.source_amount * r.rate AS deposit_amount_gbp,
           mv.source_amount AS deposit_amount, mv.sourcecurrency AS deposit_currency,
           mv.target_amount * r.inv AS exit_amount_gbp, mv.target_amount AS exit_amount,
           mv.targetcurrency AS exit_currency, mv.merchantid, dim.client, dim.legal_entity, dim.vendor,
           tx.txhash, tx.txhash_count, tx.wallet_address, mv.accountid
    FROM mv LEFT JOIN tx ON tx.paymentid = mv.id
    LEFT JOIN dim ON dim.mid = mv.merchantid
    LEFT JOIN rates r ON r.cur = mv.sourcecurrency AND r.d = CAST(mv.createdat AS DATE)
    WHERE lower(dim.client) NOT LIKE '%demo%' OR dim.client IS NULL),
t2 AS (SELECT paymentid, transaction_type, count(*) AS n FROM mart GROUP BY 1, 2)
SELECT paymentid, CAST(sum(n) AS BIGINT) AS mart_rows, count(*) AS topup_groups, max(n) AS route_rows
FROM t2 GROUP BY 1 HAVING sum(n) > 1
