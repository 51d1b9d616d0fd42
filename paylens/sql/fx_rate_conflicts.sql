SELECT dateday, basecurrency, targetcurrency, count(*) AS rows, count(rawinverseamount) AS usable,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM fx_rates GROUP BY 1, 2, 3 HAVING count(*) >= 2
