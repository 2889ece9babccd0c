SELECT snapshot_date, region, count(*) AS objects_count FROM live_cleaned GROUP BY snapshot_date, region
