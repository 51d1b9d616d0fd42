WITH e AS (SELECT DISTINCT * FROM ledger_entries),
rates AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2),
j AS (
    SELECT e.id, e.currency, e.amount, e.createdat, r.d, r.rate
    FROM e ASOF LEFT JOIN rates r ON r.cur = e.currency AND CAST(e.createdat AS DATE) >= r.d)
SELECT id, currency, CASE WHEN d >= CAST(createdat AS DATE) - 7 THEN d END AS rate_day,
       CASE WHEN d >= CAST(createdat AS DATE) - 7 THEN amount * rate END AS amount_gbp
FROM j
