SELECT source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at, min(snapshot_date) AS snapshot_date, count(*) AS n_rows,
       count(DISTINCT (house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
                       address, full_address, communal_service_id, description)) AS n_distinct,
       count(*) - count(DISTINCT (house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
                       address, full_address, communal_service_id, description)) AS n_repeated
FROM house_snapshots GROUP BY source_file, loaded_at
