WITH scoped AS (
    SELECT DISTINCT * FROM ledger_entries
    WHERE merchantid IS NOT NULL AND NOT starts_with(merchantid, 'xx')
      AND (paymentmethod IN ('CRYPTO_DEPOSIT', 'CRYPTO_PAYMENT', 'CRYPTO', 'CRYPTO_PAYOUT')
           OR (paymentmethod IS NULL AND remarks IS NOT NULL))
      AND transactionid IS NOT NULL
      AND NOT (upper(transactiontype) IN ('NETWORK_FEE', 'NETWORK_INTERNAL')
               AND createdat < TIMESTAMP '2020-01-01 00:00:00'))
SELECT * FROM scoped
