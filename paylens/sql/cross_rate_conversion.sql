WITH RECURSIVE clear AS (
    SELECT dateday, basecurrency, targetcurrency, any_value(rate) AS rate, any_value(rawinverseamount) AS inverse
    FROM (SELECT DISTINCT * FROM fx_rates WHERE rawinverseamount IS NOT NULL) GROUP BY ALL HAVING count(*) = 1),
steps AS (
    SELECT dateday AS day, targetcurrency AS source, basecurrency AS target, rate AS factor FROM clear
    UNION ALL
    SELECT dateday, basecurrency, targetcurrency, inverse FROM clear back
    WHERE NOT EXISTS (FROM clear c WHERE c.dateday = back.dateday AND c.basecurrency = back.targetcurrency
                                     AND c.targetcurrency = back.basecurrency)),
walks AS (
    SELECT DISTINCT day, 'GBP' AS currency, ['GBP'] AS stops, 1.0::DOUBLE AS factor FROM steps
    UNION ALL
    SELECT day, source, [source] || stops, walks.factor * steps.factor
    FROM walks JOIN steps USING (day) WHERE currency = target AND NOT list_contains(stops, source)),
best AS (
    SELECT DISTINCT ON (day, currency) day, currency, array_to_string(stops, '>') AS path, factor
    FROM walks ORDER BY day, currency, len(stops), path)
SELECT id, e.currency, CASE WHEN e.currency = 'GBP' AND createdat IS NOT NULL THEN 'GBP' ELSE path END AS path,
       amount * CASE WHEN e.currency = 'GBP' AND createdat IS NOT NULL THEN 1 ELSE factor END AS amount_gbp
FROM (SELECT DISTINCT * FROM ledger_entries) e LEFT JOIN best ON day = createdat::DATE AND best.currency = e.currency
