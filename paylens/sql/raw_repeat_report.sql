SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, (SELECT count(DISTINCT id) FROM payments) AS distinct_keys
UNION ALL
SELECT 'settlements' AS table_name, (SELECT count(*) FROM settlements) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM settlements)) AS distinct_rows, (SELECT count(DISTINCT id) FROM settlements) AS distinct_keys
UNION ALL
SELECT 'chain_txns' AS table_name, (SELECT count(*) FROM chain_txns) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM chain_txns)) AS distinct_rows, (SELECT count(DISTINCT _id) FROM chain_txns) AS distinct_keys
UNION ALL
SELECT 'ledger_entries' AS table_name, (SELECT count(*) FROM ledger_entries) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS distinct_rows, (SELECT count(DISTINCT id) FROM ledger_entries) AS distinct_keys
UNION ALL
SELECT 'addresses' AS table_name, (SELECT count(*) FROM addresses) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses)) AS distinct_rows, (SELECT count(DISTINCT id) FROM addresses) AS distinct_keys
