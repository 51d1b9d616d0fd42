-- Each bucket summed over the entries, and over the reconciliation, which may repeat them.
WITH totals AS (
    SELECT 'entries' AS side, sum(COLUMNS('^[a-z_]+_amount_gbp$')) AS '\0' FROM ledger_revenue_entries
    UNION ALL BY NAME
    SELECT 'mart' AS side, sum(COLUMNS('^([a-oq-z][a-z_]*)_amount_gbp$')) AS '\0' FROM ledger_rollup),
long AS (FROM totals UNPIVOT INCLUDE NULLS (total FOR bucket IN (COLUMNS(* EXCLUDE side))))
SELECT bucket, max(total) FILTER (side = 'entries') AS entries_total, max(total) FILTER (side = 'mart') AS mart_total,
       mart_total - entries_total AS drift
FROM long GROUP BY bucket
