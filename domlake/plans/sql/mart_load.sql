SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, run_date FROM house_mart
UNION ALL
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, DATE '2026-12-08' AS run_date FROM live_accepted WHERE snapshot_date = DATE '2026-12-08'
