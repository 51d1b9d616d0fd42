WITH scoped AS (
    SELECT DISTINCT * FROM ledger_entries
    WHERE merchantid IS NOT NULL AND NOT starts_with(merchantid, 'xx')
      AND (paymentmethod IN ('CRYPTO_DEPOSIT', 'CRYPTO_PAYMENT', 'CRYPTO', 'CRYPTO_PAYOUT')
           OR (paymentmethod IS NULL AND remarks IS NOT NULL))
      AND transactionid IS NOT NULL
      AND NOT (upper(transactiontype) IN ('NETWORK_FEE', 'NETWORK_INTERNAL')
               AND createdat < TIMESTAMP '2020-01-01 00:00:00')),
l AS (SELECT currency, CAST(createdat AS DATE) AS day, CASE WHEN upper(transactiontype) IN ('FEE', 'NETWORK_FEE', 'NETWORK_FEE_COVERAGE') THEN amount
         WHEN upper(transactiontype) IN ('FEE_REFUND', 'NETWORK_FEE_REFUND', 'TRANSFER_EXTERNAL') THEN -amount
         WHEN upper(transactiontype) = 'FX' AND debitcredit = 'CREDIT' THEN amount
         WHEN upper(transactiontype) = 'FX' AND debitcredit = 'DEBIT' THEN -amount
         ELSE 0 END AS g,
             CASE WHEN upper(transactiontype) = 'NETWORK_INTERNAL' THEN amount ELSE 0 END AS c FROM scoped)
SELECT currency, day, sum(g) AS gross_revenue_local, sum(c) AS cost_local, count(*) AS entries
FROM l GROUP BY 1, 2
