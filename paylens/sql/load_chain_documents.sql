SELECT _id AS doc_id, id, merchantId AS merchantid, amount, decimals, txHash AS txhash,
       addressId AS addressid, walletId AS walletid, accountId AS accountid, currency, state,
       paymentId AS paymentid, payment AS payment_oid, direction, isTestnet AS istestnet, isSandbox AS issandbox,
       __v, createdAt AS createdat, updatedAt AS updatedat, minedTimestamp AS minedtimestamp,
       CAST(coalesce(len(details_destinations), 0) AS INTEGER) AS destination_count
FROM (SELECT DISTINCT ON (_id) * FROM chain_txns)
