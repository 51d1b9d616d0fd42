WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1)
SELECT id, merchantid, status, createdat, sourcecurrency, sourceamount FROM cur
WHERE status IN ('paid', 'overpaid', 'underpaid')
  AND id NOT IN (SELECT paymentId FROM chain_txns WHERE state = 'confirmed' AND paymentId IS NOT NULL)
