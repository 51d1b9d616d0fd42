WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1),
u AS (
    SELECT accountid, createdat, merchantid, 1 AS p, 0 AS e FROM cur
    UNION ALL
    SELECT accountid, createdat, merchantid, 0, 1 FROM (SELECT DISTINCT * FROM ledger_entries))
SELECT accountid, CAST(sum(p) AS BIGINT) AS payments, CAST(sum(e) AS BIGINT) AS entries, min(createdat) AS first_seen,
       max(createdat) AS last_seen, count(DISTINCT merchantid) AS merchants
FROM u WHERE accountid IS NOT NULL GROUP BY 1
