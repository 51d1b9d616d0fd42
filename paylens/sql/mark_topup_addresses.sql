WITH marks AS (
    SELECT id, CASE WHEN lower(externalid) LIKE '%topup%' OR lower(type) LIKE '%topup%' THEN 'Topup' END AS topup_mark
    FROM addresses)
SELECT * FROM marks
