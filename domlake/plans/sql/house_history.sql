WITH seen AS (
  SELECT DISTINCT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
    address, full_address, communal_service_id, description, snapshot_date
  FROM live_accepted
),
conflicts AS (SELECT house_id, snapshot_date FROM seen GROUP BY ALL HAVING count(*) > 1),
places AS (
  SELECT house_id, snapshot_date,
    row_number() OVER (PARTITION BY house_id ORDER BY snapshot_date) AS place,
    count(*) OVER (PARTITION BY house_id) AS places
  FROM (SELECT DISTINCT house_id FROM seen) CROSS JOIN (SELECT DISTINCT snapshot_date FROM house_snapshots)
  WHERE (house_id, snapshot_date) NOT IN (SELECT (house_id, snapshot_date) FROM conflicts)
),
runs AS (
  SELECT *, place - row_number() OVER (
    PARTITION BY house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
      address, full_address, communal_service_id, description ORDER BY place) AS run
  FROM seen JOIN places USING (house_id, snapshot_date)
)
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
  address, full_address, communal_service_id, description,
  min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, max(place) = max(places) AS is_current
FROM runs
GROUP BY house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
  address, full_address, communal_service_id, description, run
