-- Net revenue is what entries add and take away by kind. It is unknown only if all entries are
-- of one kind that counts and none has an amount in GBP.
WITH signs(kind, effect) AS (VALUES
    ('FEE', 1), ('FEE_REFUND', -1), ('NETWORK_FEE', 1), ('NETWORK_FEE_COVERAGE', 1), ('NETWORK_FEE_REFUND', -1),
    ('NETWORK_INTERNAL', -1), ('TOPUP_EXTERNAL', 1), ('TRANSFER_EXTERNAL', -1)),
entries AS (
    SELECT transactionid, synced_at < TIMESTAMP '2021-01-01' AS early, upper(transactiontype) AS kind, amount_gbp,
           coalesce(effect, 0) AS effect
    FROM ledger_scope_filter JOIN ledger_amount_gbp USING (id) LEFT JOIN signs ON signs.kind = upper(transactiontype)),
upto AS (SELECT *, true AS before FROM entries WHERE early UNION ALL SELECT *, false FROM entries),
nets AS (
    SELECT transactionid, before, count(*) AS entries, count(*) FILTER (NOT early) AS late,
           if(count(amount_gbp) = 0 AND count(DISTINCT kind) = 1 AND bool_or(effect <> 0), NULL,
              coalesce(sum(effect * amount_gbp), 0)) AS net
    FROM upto GROUP BY ALL)
SELECT a.transactionid, coalesce(b.entries, 0) AS entries_before, a.late AS entries_new, b.net AS net_before, a.net AS net_after
FROM (FROM nets WHERE NOT before) a LEFT JOIN (FROM nets WHERE before) b USING (transactionid)
WHERE a.late > 0
