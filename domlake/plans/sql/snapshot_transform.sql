SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description FROM live_cleaned WHERE snapshot_date = DATE '2026-12-08'
