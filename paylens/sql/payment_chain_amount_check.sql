WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedat DESC, synced_at DESC) AS rn
        FROM payments) WHERE rn = 1),
docs AS (SELECT DISTINCT ON (_id) *, CASE WHEN amount IS NULL OR decimals IS NULL OR NOT regexp_full_match(amount, '[0-9]+') THEN NULL
     WHEN decimals <= 0 THEN TRY_CAST(amount || repeat('0', -decimals) AS DECIMAL(38,18))
     ELSE TRY_CAST(
        left(lpad(amount, CAST(greatest(length(amount), decimals + 1) AS INTEGER), '0'), greatest(length(amount), decimals + 1) - decimals)
        || '.' || right(lpad(amount, CAST(greatest(length(amount), decimals + 1) AS INTEGER), '0'), decimals) AS DECIMAL(38,18)) END AS value FROM chain_txns WHERE state = 'confirmed' AND paymentId IS NOT NULL),
j AS (SELECT c.id, c.sourcecurrency, c.sourceamount, d.currency, d.value FROM cur c JOIN docs d ON d.paymentId = c.id),
a AS (
    SELECT id, sourcecurrency, sourceamount,
           CAST(sum(CASE WHEN currency = sourcecurrency THEN value END) AS DECIMAL(38,18)) AS chain_amount,
           count(*) FILTER (WHERE NOT coalesce(currency = sourcecurrency, false)) AS other_currency_docs
    FROM j GROUP BY 1, 2, 3)
SELECT id, sourcecurrency, sourceamount, chain_amount, other_currency_docs,
       CAST(chain_amount AS DOUBLE) - sourceamount AS difference FROM a
