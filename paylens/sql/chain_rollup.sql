WITH docs AS (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE state = 'confirmed' AND paymentId IS NOT NULL),
marks AS (
    SELECT id, CASE WHEN lower(externalid) LIKE '%topup%' OR lower(type) LIKE '%topup%' THEN 'Topup' END AS topup_mark
    FROM addresses),
t AS (
    SELECT d.paymentId AS paymentid, m.topup_mark, d.txHash AS txhash, d.details_destinations[d.__v + 1] AS dest
    FROM docs d LEFT JOIN marks m ON d.addressId = m.id)
SELECT paymentid, topup_mark, count(txhash) AS txhash_count,
       string_agg(txhash, ', ' ORDER BY txhash ASC NULLS LAST, dest ASC NULLS LAST) AS txhash, string_agg(dest, ', ' ORDER BY txhash ASC NULLS LAST, dest ASC NULLS LAST) AS wallet_address
FROM t GROUP BY paymentid, topup_mark
