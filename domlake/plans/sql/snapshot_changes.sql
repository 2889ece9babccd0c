WITH v AS (
  SELECT DISTINCT snapshot_date, house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description
  FROM live_raw WHERE house_id IS NOT NULL
),
days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM v)
),
sig AS (
  SELECT snapshot_date, house_id,
         list_sort(list(md5(CAST((latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description) AS VARCHAR)))) AS s
  FROM v GROUP BY snapshot_date, house_id
),
cur AS (SELECT d.snapshot_date, g.house_id, g.s FROM days d JOIN sig g ON g.snapshot_date = d.snapshot_date WHERE d.prev_date IS NOT NULL),
prev AS (SELECT d.snapshot_date, g.house_id, g.s FROM days d JOIN sig g ON g.snapshot_date = d.prev_date)
SELECT coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date, coalesce(c.house_id, p.house_id) AS house_id,
       CASE WHEN p.house_id IS NULL THEN 'added' WHEN c.house_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.snapshot_date = p.snapshot_date AND c.house_id = p.house_id
WHERE c.s IS DISTINCT FROM p.s
