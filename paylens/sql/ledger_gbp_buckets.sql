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
    ELSE 0 END AS fx_amount_gbp FROM conv e)
SELECT id, fee_amount_gbp, network_fee_amount_gbp, network_fee_coverage_amount_gbp, network_internal_amount_gbp,
       fee_refund_amount_gbp, network_fee_refund_amount_gbp, transfer_external_amount_gbp,
       topup_external_amount_gbp, fx_amount_gbp FROM b
