WITH g AS (SELECT * FROM fx_rates WHERE basecurrency = 'GBP'),
grid AS (
    SELECT targetcurrency,
           CAST(unnest(generate_series((SELECT min(dateday) FROM g), (SELECT max(dateday) FROM g), INTERVAL 1 DAY)) AS DATE) AS dateday
    FROM (SELECT DISTINCT targetcurrency FROM g)),
k AS (SELECT targetcurrency, dateday, count(rawinverseamount) AS usable_rows, count(*) AS rows_any FROM g GROUP BY 1, 2)
SELECT d.targetcurrency, d.dateday, coalesce(k.usable_rows, 0) AS usable_rows, coalesce(k.rows_any, 0) AS rows_any
FROM grid d LEFT JOIN k ON k.targetcurrency = d.targetcurrency AND k.dateday = d.dateday
WHERE coalesce(k.usable_rows, 0) <> 1
