WITH d AS (SELECT DISTINCT ON (_id) * FROM chain_txns WHERE details_destinations IS NOT NULL AND len(details_destinations) > 0)
SELECT d._id AS _sdc_source_key__id, CAST(i - 1 AS INTEGER) AS _sdc_level_0_id, d.details_destinations[i] AS address
FROM d, range(1, len(d.details_destinations) + 1) AS r(i)
