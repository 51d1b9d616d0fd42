-- Entries are summed for each distinct set of their labels; every payments-mart row of the
-- same id then stands beside these sums. Equal mart rows are one row that counts as often.
WITH entry_sums AS (
    SELECT COLUMNS(['transactionid', 'paymentid', 'subtype', 'merchantname']) AS 'pl_\0', min(createdat) AS ledger_createdat,
           sum(COLUMNS('.+_(amount_gbp|local|entries)$')) AS 'sum_\0',
           max(COLUMNS(['credit_currency', 'debit_currency', 'pl_type'])) AS 'max_\0'
    FROM ledger_revenue_entries GROUP BY ALL),
mart_rows AS (
    SELECT COLUMNS(* EXCLUDE (volume, volume_currency, volume_gbp)) AS 'pm_\0', count(*) AS times
    FROM payments_mart GROUP BY ALL)
SELECT pm_paymentid, pm_createdat, pm_accountid, COLUMNS('pm_(transaction_type|sub_type|status)'),
       COLUMNS('pm_deposit_.*'), COLUMNS('pm_exit_.*'), pm_txhash_count, pm_txhash, pm_wallet_address,
       pm_merchantid, pm_client, pm_vendor, pm_legal_entity, pl_transactionid, pl_paymentid, pl_subtype, pl_merchantname, ledger_createdat,
       COLUMNS('sum_(.*)') * coalesce(times, 1) AS '\1', COLUMNS('max_(.*_currency)') AS '\1', max_pl_type AS pl_type
FROM mart_rows FULL JOIN entry_sums ON pm_paymentid = pl_transactionid
