WITH created AS (SELECT id, min(createdat) AS createdat FROM payments GROUP BY id),
mined AS (SELECT paymentId AS id, min(minedTimestamp) AS confirmed_at FROM chain_txns WHERE state = 'confirmed' GROUP BY 1)
SELECT id, createdat, createdat + INTERVAL 1 HOUR AS deadline_at, confirmed_at
FROM created LEFT JOIN mined USING (id)
WHERE confirmed_at IS NULL OR confirmed_at > createdat + INTERVAL 1 HOUR
