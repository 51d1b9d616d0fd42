WITH d AS (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE txHash IS NOT NULL)
SELECT txHash AS txhash, count(*) AS documents, count(DISTINCT paymentId) AS payments,
       count(*) FILTER (WHERE state = 'confirmed') AS confirmed
FROM d GROUP BY 1 HAVING count(*) >= 2
