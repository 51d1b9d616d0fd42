WITH e AS (
    SELECT DISTINCT * FROM ledger_entries
    WHERE upper(debitcredit) IN ('CREDIT', 'DEBIT') AND amount IS NOT NULL AND createdat IS NOT NULL),
t AS (
    SELECT currency, CAST(createdat AS DATE) AS day,
           sum(CASE WHEN upper(debitcredit) = 'CREDIT' THEN amount ELSE 0 END) AS credits,
           sum(CASE WHEN upper(debitcredit) = 'DEBIT' THEN amount ELSE 0 END) AS debits, count(*) AS entries
    FROM e GROUP BY 1, 2)
SELECT currency, day, credits, debits, credits - debits AS net, entries FROM t
