SELECT DISTINCT id, createdat, synced_at,
       CAST(floor((epoch_us(synced_at) - epoch_us(createdat)) / 1000000) AS BIGINT) AS lag_seconds
FROM ledger_entries
WHERE createdat IS NOT NULL AND epoch_us(synced_at) - epoch_us(createdat) > 86400000000
