SELECT snapshot_date, house_id, count(*) AS n_rows,
       count(DISTINCT (latitude, longitude, maintenance_year, square, population, region, locality_name,
                       address, full_address, communal_service_id, description)) AS n_distinct
FROM live_raw WHERE house_id IS NOT NULL
GROUP BY snapshot_date, house_id HAVING count(*) > 1
