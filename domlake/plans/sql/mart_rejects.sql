SELECT house_id, snapshot_date, source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at,
       CASE WHEN house_id IS NULL THEN 'missing_id' ELSE 'id_out_of_range' END AS reason
FROM cleaned_all WHERE house_id IS NULL OR house_id < 0 OR house_id > 4294967295
