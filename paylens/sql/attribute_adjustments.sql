WITH rates AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2),
known AS (SELECT id FROM payments UNION SELECT transactionid FROM settlements),
e AS (SELECT *, coalesce(merchantid IS NOT NULL AND NOT starts_with(merchantid, 'xx')
      AND (paymentmethod IN ('CRYPTO_DEPOSIT', 'CRYPTO_PAYMENT', 'CRYPTO', 'CRYPTO_PAYOUT')
           OR (paymentmethod IS NULL AND remarks IS NOT NULL))
      AND transactionid IS NOT NULL
      AND NOT (upper(transactiontype) IN ('NETWORK_FEE', 'NETWORK_INTERNAL')
               AND createdat < TIMESTAMP '2020-01-01 00:00:00'), false) AS in_revenue
      FROM (SELECT DISTINCT * FROM ledger_entries WHERE contains(remarks, '#'))),
c AS (SELECT e.*, e.amount * r.rate AS gbp FROM e LEFT JOIN rates r ON r.cur = e.currency AND r.d = CAST(e.createdat AS DATE))
SELECT c.id, m.id AS merchantid, coalesce(k1.id, k2.id) AS paymentid, in_revenue, gbp AS amount_gbp,
       CASE WHEN upper(transactiontype) IN ('FEE', 'NETWORK_FEE', 'NETWORK_FEE_COVERAGE', 'TOPUP_EXTERNAL') THEN gbp
            WHEN upper(transactiontype) IN ('FEE_REFUND', 'NETWORK_FEE_REFUND', 'TRANSFER_EXTERNAL', 'NETWORK_INTERNAL') THEN -gbp
            ELSE 0 END AS net_effect_gbp
FROM c LEFT JOIN merchants m ON m.id = coalesce(c.merchantid, split_part(remarks, '#', 2))
LEFT JOIN known k1 ON k1.id = c.transactionid LEFT JOIN known k2 ON k2.id = split_part(remarks, '#', 5)
