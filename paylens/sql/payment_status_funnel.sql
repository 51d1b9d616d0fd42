WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1),
c AS (SELECT merchantid, CAST(date_trunc('month', CAST(createdat AS DATE)) AS DATE) AS month, status, count(*) AS payments FROM cur GROUP BY 1, 2, 3)
SELECT merchantid, month, status, payments,
       payments / sum(payments) OVER (PARTITION BY merchantid, month) AS share FROM c
