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
x AS (
    SELECT s.id, s.merchantid, upper(s.transactiontype) AS entry_type, s.amount * r.rate AS amount_gbp
    FROM scoped s JOIN rates r ON r.cur = s.currency AND r.d = CAST(s.createdat AS DATE)
    WHERE s.amount IS NOT NULL),
ro AS (
    SELECT *, row_number() OVER (PARTITION BY merchantid, entry_type ORDER BY amount_gbp) AS rn,
           count(*) OVER (PARTITION BY merchantid, entry_type) AS n FROM x),
med AS (SELECT merchantid, entry_type, amount_gbp AS median FROM ro WHERE rn = (n + 1) // 2),
dev AS (
    SELECT x.*, m.median, abs(x.amount_gbp - m.median) AS dv FROM x
    JOIN med m ON m.merchantid IS NOT DISTINCT FROM x.merchantid AND m.entry_type = x.entry_type),
rd AS (
    SELECT *, row_number() OVER (PARTITION BY merchantid, entry_type ORDER BY dv) AS rn,
           count(*) OVER (PARTITION BY merchantid, entry_type) AS n FROM dev),
mad AS (SELECT merchantid, entry_type, dv AS mad FROM rd WHERE rn = (n + 1) // 2)
SELECT d.id, d.merchantid, d.entry_type, d.amount_gbp, d.median, m.mad, abs(d.amount_gbp - d.median) / m.mad AS score
FROM dev d JOIN mad m ON m.merchantid IS NOT DISTINCT FROM d.merchantid AND m.entry_type = d.entry_type
WHERE m.mad > 0 AND abs(d.amount_gbp - d.median) / m.mad > 10
