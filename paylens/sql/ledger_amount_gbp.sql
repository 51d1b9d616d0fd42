WITH e AS (SELECT DISTINCT * FROM ledger_entries),
rates AS (
    SELECT targetcurrency AS cur, dateday AS d,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rate) END AS rate,
           CASE WHEN count(*) > 1 THEN error('two usable rates') ELSE max(rawinverseamount) END AS inv
    FROM fx_rates WHERE basecurrency = 'GBP' AND rawinverseamount IS NOT NULL GROUP BY 1, 2)
SELECT e.id, e.currency, e.createdat, e.amount, e.amount * r.rate AS amount_gbp
FROM e LEFT JOIN rates r ON r.cur = e.currency AND r.d = CAST(e.createdat AS DATE)
