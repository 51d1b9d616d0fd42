WITH sheet AS (SELECT DISTINCT manual_name FROM client_names WHERE sourcename = 'prd-merchants')
SELECT DISTINCT m.id AS merchantid, m.merchantname, s.manual_name
FROM merchants m JOIN sheet s
  ON lower(regexp_replace(s.manual_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.merchantname, '^\s+|\s+$', '', 'g'))
WHERE m.merchantname IS NOT NULL AND m.merchantname NOT IN (SELECT manual_name FROM sheet)
