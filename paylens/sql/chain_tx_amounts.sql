SELECT _id AS doc_id, currency, amount, decimals, CASE WHEN amount IS NULL OR decimals IS NULL OR NOT regexp_full_match(amount, '[0-9]+') THEN NULL
     WHEN decimals <= 0 THEN TRY_CAST(amount || repeat('0', -decimals) AS DECIMAL(38,18))
     ELSE TRY_CAST(
        left(lpad(amount, CAST(greatest(length(amount), decimals + 1) AS INTEGER), '0'), greatest(length(amount), decimals + 1) - decimals)
        || '.' || right(lpad(amount, CAST(greatest(length(amount), decimals + 1) AS INTEGER), '0'), decimals) AS DECIMAL(38,18)) END AS value
FROM (SELECT DISTINCT ON (_id) * FROM chain_txns)
