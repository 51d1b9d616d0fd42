WITH e AS (SELECT DISTINCT * FROM ledger_entries)
SELECT e.id, CASE WHEN e.remarks LIKE '%#%' THEN 'adjustment' END AS pl_type,
       coalesce(e.merchantid, split_part(e.remarks, '#', 2)) AS merchantid,
       split_part(e.remarks, '#', 3) AS subtype, split_part(e.remarks, '#', 5) AS paymentid,
       CASE WHEN e.remarks LIKE '%#%' THEN m.merchantname END AS merchantname
FROM e LEFT JOIN merchants m ON m.id = split_part(e.remarks, '#', 2)
