SELECT DISTINCT field_name, raw, CASE WHEN raw = '—' THEN NULL ELSE raw END AS value FROM (
  SELECT 'maintenance_year' AS field_name, maintenance_year AS raw FROM house_snapshots
  UNION ALL SELECT 'square', square FROM house_snapshots
  UNION ALL SELECT 'population', population FROM house_snapshots
)
