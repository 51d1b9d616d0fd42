WITH v AS (SELECT DISTINCT ON (id, updatedat) * FROM payments),
o AS (
    SELECT id, updatedat, status,
           lag(status) OVER (PARTITION BY id ORDER BY updatedat, synced_at) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY updatedat, synced_at) AS rn
    FROM v)
SELECT id, updatedat AS changed_at, CASE WHEN rn = 1 THEN NULL ELSE prev END AS from_status, status AS to_status
FROM o WHERE rn = 1 OR status IS DISTINCT FROM prev
