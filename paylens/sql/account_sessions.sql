WITH entries AS (SELECT DISTINCT * FROM ledger_entries WHERE createdat IS NOT NULL),
marked AS (
    SELECT *, createdat > lag(createdat) OVER own + INTERVAL 1 HOUR AS opens FROM entries WINDOW own AS (PARTITION BY accountid ORDER BY createdat)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY accountid ORDER BY createdat) AS session FROM marked)
SELECT accountid, min(createdat) AS started_at, max(createdat) AS ended_at, count(*) AS entries, count(DISTINCT transactionid) AS transactions
FROM numbered GROUP BY accountid, session
