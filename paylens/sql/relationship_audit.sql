WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1),
docs AS (SELECT DISTINCT ON (_id) * FROM chain_txns),
addr AS (SELECT DISTINCT * FROM addresses), merch AS (SELECT DISTINCT * FROM merchants),
sett AS (SELECT DISTINCT * FROM settlements), routes AS (SELECT DISTINCT * FROM merchant_routes),
ents AS (SELECT DISTINCT * FROM legal_entities), entries AS (SELECT DISTINCT * FROM ledger_entries)
SELECT 'payment_chain' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.paymentId IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.paymentId IS NOT NULL AND c.paymentId NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM cur WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.paymentId, count(*) AS n FROM docs c2
                 WHERE c2.paymentId IN (SELECT id FROM cur) GROUP BY 1)), 0) AS max_fanout
FROM docs c
UNION ALL
SELECT 'chain_address' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.addressId IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.addressId IS NOT NULL AND c.addressId NOT IN (SELECT id FROM addr WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM addr WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.addressId, count(*) AS n FROM docs c2
                 WHERE c2.addressId IN (SELECT id FROM addr) GROUP BY 1)), 0) AS max_fanout
FROM docs c
UNION ALL
SELECT 'payment_merchant' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.merchantid IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.merchantid IS NOT NULL AND c.merchantid NOT IN (SELECT id FROM merch WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM merch WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.merchantid, count(*) AS n FROM cur c2
                 WHERE c2.merchantid IN (SELECT id FROM merch) GROUP BY 1)), 0) AS max_fanout
FROM cur c
UNION ALL
SELECT 'settlement_merchant' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.merchantid IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.merchantid IS NOT NULL AND c.merchantid NOT IN (SELECT id FROM merch WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM merch WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.merchantid, count(*) AS n FROM sett c2
                 WHERE c2.merchantid IN (SELECT id FROM merch) GROUP BY 1)), 0) AS max_fanout
FROM sett c
UNION ALL
SELECT 'merchant_route' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c._sdc_source_key_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE c._sdc_source_key_id IS NOT NULL AND c._sdc_source_key_id NOT IN (SELECT id FROM merch WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM merch WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2._sdc_source_key_id, count(*) AS n FROM routes c2
                 WHERE c2._sdc_source_key_id IN (SELECT id FROM merch) GROUP BY 1)), 0) AS max_fanout
FROM routes c
UNION ALL
SELECT 'merchant_entity' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.issuerentityid IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.issuerentityid IS NOT NULL AND c.issuerentityid NOT IN (SELECT entityid FROM ents WHERE entityid IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT entityid FROM ents WHERE entityid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.issuerentityid, count(*) AS n FROM merch c2
                 WHERE c2.issuerentityid IN (SELECT entityid FROM ents) GROUP BY 1)), 0) AS max_fanout
FROM merch c
UNION ALL
SELECT 'ledger_payment' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.transactionid IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.transactionid IS NOT NULL AND c.transactionid NOT IN (SELECT id FROM cur WHERE id IS NOT NULL)) AS orphans,
       (SELECT count(*) FROM (SELECT id FROM cur WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_parent_keys,
       coalesce((SELECT max(n) FROM (SELECT c2.transactionid, count(*) AS n FROM entries c2
                 WHERE c2.transactionid IN (SELECT id FROM cur) GROUP BY 1)), 0) AS max_fanout
FROM entries c
