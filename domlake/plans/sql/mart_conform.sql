SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
       address, full_address, communal_service_id, description, snapshot_date, accepted
FROM conformed
