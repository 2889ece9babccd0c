SELECT snapshot_date,
       CAST(count(*) FILTER (WHERE house_id IS NULL AND latitude IS NULL AND longitude IS NULL
         AND maintenance_year IS NULL AND square IS NULL AND population IS NULL AND region IS NULL
         AND locality_name IS NULL AND address IS NULL AND full_address IS NULL
         AND communal_service_id IS NULL AND description IS NULL) AS BIGINT) AS empty_rows
FROM live_cleaned GROUP BY snapshot_date
