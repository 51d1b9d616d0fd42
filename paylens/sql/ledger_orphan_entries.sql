SELECT DISTINCT id, transactionid, merchantid, transactiontype, createdat, amount, currency
FROM ledger_entries
WHERE transactionid IS NOT NULL
  AND transactionid NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)
  AND transactionid NOT IN (SELECT transactionid FROM settlements WHERE transactionid IS NOT NULL)
