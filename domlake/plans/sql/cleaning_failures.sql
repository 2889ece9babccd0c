SELECT snapshot_date, field_name,
       count(raw) AS n_present,
       count(*) FILTER (WHERE raw = '—') AS n_placeholder,
       count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '—' AND NOT parsed) AS n_failed,
       count(*) FILTER (WHERE parsed) AS n_parsed
FROM (
  SELECT snapshot_date, 'maintenance_year' AS field_name, raw_maintenance_year AS raw, maintenance_year IS NOT NULL AS parsed FROM live_cleaned
  UNION ALL SELECT snapshot_date, 'square', raw_square, square IS NOT NULL FROM live_cleaned
  UNION ALL SELECT snapshot_date, 'population', raw_population, population IS NOT NULL FROM live_cleaned
  UNION ALL SELECT snapshot_date, 'communal_service_id', raw_communal_service_id, communal_service_id IS NOT NULL FROM live_cleaned
) GROUP BY 1, 2
