WITH e AS (SELECT DISTINCT * FROM ledger_entries),
r AS (
    SELECT id, nullif(concat_ws(',',
        CASE WHEN amount IS NULL THEN 'amount_null' END,
        CASE WHEN createdat IS NULL THEN 'created_null' END,
        CASE WHEN debitcredit IS NULL OR upper(debitcredit) NOT IN ('CREDIT', 'DEBIT') THEN 'side_invalid' END,
        CASE WHEN transactiontype IS NULL OR trim(transactiontype) = '' THEN 'type_null' END,
        CASE WHEN transactionid IS NULL AND (remarks IS NULL OR remarks NOT LIKE '%#%') THEN 'unreferenced' END), '') AS reasons
    FROM e)
SELECT id, reasons IS NULL AS is_valid, reasons FROM r
