WITH d AS (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE details_sources IS NOT NULL AND len(details_sources) > 0)
SELECT d._id AS _sdc_source_key__id, CAST(i - 1 AS INTEGER) AS _sdc_level_0_id, d.details_sources[i] AS address
FROM d, range(1, len(d.details_sources) + 1) AS r(i)
