WITH v AS (SELECT DISTINCT ON (id, updatedat) * FROM payments),
l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn FROM v)
    WHERE rn = 1),
a AS (
    SELECT l.id, l.status AS final_status, l.createdat, min(v.updatedat) FILTER (WHERE v.status IS NOT DISTINCT FROM l.status) AS first_at,
           (SELECT count(*) FROM v v2 WHERE v2.id = l.id) AS versions
    FROM l JOIN v ON v.id = l.id GROUP BY l.id, l.status, l.createdat)
SELECT id, final_status, (epoch_us(first_at) - epoch_us(createdat)) / 1000000.0 AS seconds_to_final, versions
FROM a WHERE final_status NOT IN ('pending', 'confirming')
