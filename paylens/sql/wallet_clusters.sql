WITH RECURSIVE
docs AS (SELECT DISTINCT * FROM chain_txns),
inc AS (
    SELECT d._id AS doc, s AS node
    FROM docs d, (SELECT unnest(d.details_sources) AS s) t
    WHERE s IS NOT NULL),
star AS (SELECT doc, min(node) AS root FROM inc GROUP BY doc),
edges AS (
    SELECT i.node AS a, s.root AS b FROM inc i JOIN star s ON s.doc = i.doc
    UNION
    SELECT s.root AS a, i.node AS b FROM inc i JOIN star s ON s.doc = i.doc),
reach(node, other) AS (
    SELECT DISTINCT node, node FROM inc
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT node AS address, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reach GROUP BY node
