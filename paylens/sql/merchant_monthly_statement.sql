WITH scoped AS (
    SELECT DISTINCT * FROM ledger_entries
    WHERE merchantid IS NOT NULL AND NOT starts_with(merchantid, 'xx')
      AND (paymentmethod IN ('CRYPTO_DEPOSIT', 'CRYPTO_PAYMENT', 'CRYPTO', 'CRYPTO_PAYOUT')
           OR (paymentmethod IS NULL AND remarks IS NOT NULL))
      AND transactionid IS NOT NULL
      AND NOT (upper(transactiontype) IN ('NETWORK_FEE', 'NETWORK_INTERNAL')
               AND createdat < TIMESTAMP '2020-01-01 00:00:00')),
rates AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2),
conv AS (
    SELECT s.*, s.amount * r.rate AS amount_gbp
    FROM scoped s LEFT JOIN rates r ON r.cur = s.currency AND r.d = CAST(s.createdat AS DATE)),
b AS (SELECT e.*,
    CASE WHEN upper(transactiontype) = 'FEE' THEN amount_gbp ELSE 0 END AS fee_amount_gbp,
    CASE WHEN upper(transactiontype) = 'NETWORK_FEE' THEN amount_gbp ELSE 0 END AS network_fee_amount_gbp,
    CASE WHEN upper(transactiontype) = 'NETWORK_FEE_COVERAGE' THEN amount_gbp ELSE 0 END AS network_fee_coverage_amount_gbp,
    CASE WHEN upper(transactiontype) = 'NETWORK_INTERNAL' THEN amount_gbp ELSE 0 END AS network_internal_amount_gbp,
    CASE WHEN upper(transactiontype) = 'FEE_REFUND' THEN amount_gbp ELSE 0 END AS fee_refund_amount_gbp,
    CASE WHEN upper(transactiontype) = 'NETWORK_FEE_REFUND' THEN amount_gbp ELSE 0 END AS network_fee_refund_amount_gbp,
    CASE WHEN upper(transactiontype) = 'TRANSFER_EXTERNAL' THEN amount_gbp ELSE 0 END AS transfer_external_amount_gbp,
    CASE WHEN upper(transactiontype) = 'TOPUP_EXTERNAL' THEN amount_gbp ELSE 0 END AS topup_external_amount_gbp,
    CASE WHEN upper(transactiontype) = 'FX' THEN
        CASE WHEN upper(debitcredit) = 'CREDIT' THEN amount_gbp WHEN upper(debitcredit) = 'DEBIT' THEN -amount_gbp ELSE 0 END
    ELSE 0 END AS fx_amount_gbp FROM conv e),
rm AS (
    SELECT merchantid, CAST(date_trunc('month', CAST(createdat AS DATE)) AS DATE) AS month, sum(fee_amount_gbp) AS fee, sum(network_fee_amount_gbp) AS nf, sum(network_fee_coverage_amount_gbp) AS nfc,
    sum(topup_external_amount_gbp) AS topup, sum(transfer_external_amount_gbp) AS te,
    sum(network_internal_amount_gbp) AS ni, sum(fee_refund_amount_gbp) AS fr,
    sum(network_fee_refund_amount_gbp) AS nfr, sum(fx_amount_gbp) AS fx, count(*) AS entries FROM b GROUP BY 1, 2),
sett AS (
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
rates2 AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2),
g AS (
    SELECT mv.*, mv.paid_amount * r.rate AS volume_gbp, mv.source_amount * r.rate AS deposit_amount_gbp,
           mv.target_amount * r.inv AS exit_amount_gbp
    FROM mv LEFT JOIN rates2 r ON r.cur = mv.sourcecurrency AND r.d = CAST(mv.createdat AS DATE)),
vol AS (
    SELECT merchantid, CAST(date_trunc('month', CAST(createdat AS DATE)) AS DATE) AS month, count(*) AS movements,
           sum(volume_gbp) AS volume_gbp, count(*) FILTER (WHERE type = 'settlement') AS settlements,
           sum(CASE WHEN type = 'settlement' THEN volume_gbp END) AS settled_gbp
    FROM g GROUP BY 1, 2),
rev AS (SELECT merchantid, month, (fee + nf + nfc + topup - fr - nfr - te) AS gross, entries, ni FROM rm)
SELECT coalesce(vol.merchantid, rev.merchantid) AS merchantid, coalesce(vol.month, rev.month) AS month,
       coalesce(vol.movements, 0) AS movements, vol.volume_gbp, coalesce(vol.settlements, 0) AS settlements,
       vol.settled_gbp, rev.gross AS gross_revenue_in_gbp, rev.gross - rev.ni AS net_revenue_in_gbp,
       coalesce(rev.entries, 0) AS entries
FROM vol FULL OUTER JOIN rev ON vol.merchantid IS NOT DISTINCT FROM rev.merchantid AND vol.month IS NOT DISTINCT FROM rev.month
