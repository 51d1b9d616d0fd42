WITH stretches AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS resolved_at FROM payment_status_transitions)
SELECT id, changed_at AS since, to_status AS status, resolved_at
FROM stretches
WHERE to_status IN ('pending', 'confirming')
  AND coalesce(resolved_at, (SELECT max(updatedat) FROM payments)) > changed_at + INTERVAL 6 HOUR
