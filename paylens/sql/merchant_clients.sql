WITH names AS (
    SELECT manual_name, max(registered_company_name) AS reg FROM client_names
    WHERE sourcename = 'prd-merchants' GROUP BY 1),
mc AS (
    SELECT m.id AS merchantid, m.merchantname, coalesce(n.reg, m.merchantname) AS client,
           coalesce(contains(lower(coalesce(n.reg, m.merchantname)), 'demo'), false) AS is_demo
    FROM merchants m LEFT JOIN names n ON n.manual_name = m.merchantname),
v AS (
    SELECT _sdc_source_key_id AS mid, count(*) AS route_count,
           string_agg(DISTINCT vendor, ', ' ORDER BY vendor) AS vendors
    FROM merchant_routes GROUP BY 1)
SELECT mc.merchantid, mc.merchantname, mc.client, e.entityname AS legal_entity, v.vendors,
       coalesce(v.route_count, 0) AS route_count, mc.is_demo
FROM mc JOIN merchants m ON m.id = mc.merchantid
LEFT JOIN legal_entities e ON e.entityid = m.issuerentityid LEFT JOIN v ON v.mid = mc.merchantid
