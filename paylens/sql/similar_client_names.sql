WITH sheet AS (SELECT DISTINCT manual_name AS name FROM client_names WHERE sourcename = 'prd-merchants'),
names AS (SELECT name FROM sheet UNION SELECT merchantname FROM merchants WHERE merchantname IS NOT NULL),
held AS (SELECT name, unnest(list_distinct(regexp_extract_all(lower(name), '[\pL\p{Nd}]+'))) AS word FROM names),
weights AS (SELECT word, ln(1 + (SELECT count(*) FROM names) / count(*)) AS weight FROM held GROUP BY word),
totals AS (SELECT name, sum(weight) AS total FROM held JOIN weights USING (word) GROUP BY name),
shared AS (
    SELECT a.name, b.name AS other, sum(weight) AS weight
    FROM held a JOIN held b USING (word) JOIN weights USING (word) WHERE b.name IN (FROM sheet) GROUP BY ALL)
SELECT m.id AS merchantid, other AS manual_name, merchantname, s.weight / (a.total + b.total - s.weight) AS similarity
FROM merchants m JOIN shared s ON s.name = merchantname JOIN totals a ON a.name = merchantname JOIN totals b ON b.name = other
WHERE merchantname NOT IN (FROM sheet) AND s.weight / (a.total + b.total - s.weight) >= 0.55
