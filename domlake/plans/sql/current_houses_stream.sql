WITH v AS (
  SELECT DISTINCT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
         address, full_address, communal_service_id, description, snapshot_date
  FROM live_accepted
),
b AS (SELECT house_id, max(snapshot_date) AS d FROM v GROUP BY house_id),
w AS (SELECT v.* FROM v JOIN b ON v.house_id = b.house_id AND v.snapshot_date = b.d)
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
       address, full_address, communal_service_id, description, snapshot_date AS as_of_date
FROM w WHERE house_id IN (SELECT house_id FROM w GROUP BY house_id HAVING count(*) = 1)
