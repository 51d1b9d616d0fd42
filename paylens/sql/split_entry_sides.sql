SELECT id, CASE WHEN debitcredit = 'CREDIT' THEN currency END AS credit_currency,
       CASE WHEN debitcredit = 'DEBIT' THEN currency END AS debit_currency,
       CAST(CASE WHEN upper(debitcredit) = 'CREDIT' THEN 1 ELSE 0 END AS INTEGER) AS credit_entries,
       CAST(CASE WHEN upper(debitcredit) = 'DEBIT' THEN 1 ELSE 0 END AS INTEGER) AS debit_entries
FROM (SELECT DISTINCT * FROM ledger_entries)
