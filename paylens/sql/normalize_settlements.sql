WITH sett AS (
    SELECT transactionid AS id, createdat, 'settlement' AS type, '' AS payment_method,
           lower(internalstatus) AS status, amount AS paid_amount, amount AS source_amount,
           currency AS sourcecurrency, amount AS target_amount, currency AS targetcurrency,
           merchantid, accountid
    FROM (SELECT DISTINCT * FROM settlements WHERE starts_with(merchantid, 'PM-00CR')))
SELECT * FROM sett
