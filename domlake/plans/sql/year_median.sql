SELECT snapshot_date, CAST(median(maintenance_year) AS DOUBLE) AS median_year
FROM live_cleaned GROUP BY snapshot_date
