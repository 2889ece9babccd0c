SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, run_date FROM house_mart
WHERE run_date NOT IN (SELECT DISTINCT snapshot_date FROM house_snapshots)
UNION ALL
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, snapshot_date AS run_date FROM live_accepted
