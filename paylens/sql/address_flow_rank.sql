WITH RECURSIVE
docs AS (SELECT DISTINCT * FROM chain_txns WHERE state = 'confirmed'),
src0 AS (SELECT d._id AS doc, s AS node FROM docs d, (SELECT unnest(d.details_sources) AS s) t WHERE s IS NOT NULL),
dst0 AS (SELECT d._id AS doc, s AS node FROM docs d, (SELECT unnest(d.details_destinations) AS s) t WHERE s IS NOT NULL),
both_docs AS (
    SELECT a.doc, b.nt FROM (SELECT doc FROM src0 GROUP BY doc) a
    JOIN (SELECT doc, count(*) AS nt FROM dst0 GROUP BY doc) b ON a.doc = b.doc),
src AS (SELECT s.doc, s.node, b.nt FROM src0 s JOIN both_docs b ON b.doc = s.doc),
dst AS (SELECT d.doc, d.node FROM dst0 d JOIN both_docs b ON b.doc = d.doc),
outw AS (SELECT node, sum(nt) AS w FROM src GROUP BY node),
nodes AS (SELECT node FROM src UNION SELECT node FROM dst),
n AS (SELECT count(*) AS n FROM nodes),
weights AS (SELECT nodes.node, coalesce(outw.w, (SELECT n FROM n)) AS w, outw.w IS NULL AS dangling
            FROM nodes LEFT JOIN outw ON outw.node = nodes.node),
src_all AS (SELECT doc, node FROM src UNION ALL SELECT '~spread', node FROM weights WHERE dangling),
dst_all AS (SELECT doc, node FROM dst UNION ALL SELECT '~spread', node FROM nodes),
pr(it, node, rank) AS (
    SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
    UNION ALL
    SELECT it + 1, node, rank FROM (
        SELECT (SELECT max(it) FROM pr) AS it, w.node,
               (1 - 0.85) / (SELECT n FROM n) + 0.85 * coalesce(c.inflow, 0) AS rank
        FROM weights w
        LEFT JOIN (
            SELECT dd.node, sum(m.mass) AS inflow FROM dst_all dd JOIN (
                SELECT sa.doc, sum(pr.rank / w2.w) AS mass
                FROM pr JOIN weights w2 ON w2.node = pr.node JOIN src_all sa ON sa.node = pr.node
                GROUP BY sa.doc) m ON m.doc = dd.doc
            GROUP BY dd.node) c ON c.node = w.node
        WHERE (SELECT max(it) FROM pr) < 300)
)
SELECT node AS address, rank AS score FROM pr WHERE it = 300
