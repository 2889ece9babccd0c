SELECT snapshot_date, region, count(*) AS n_rows, count(maintenance_year) AS n_with_year,
       CASE WHEN count(maintenance_year) > 0
            THEN ((200 * sum(maintenance_year) + count(maintenance_year)) // (2 * count(maintenance_year))) / 100.0 END AS mean_year,
       CAST(median(maintenance_year) AS DOUBLE) AS median_year
FROM live_cleaned GROUP BY snapshot_date, region
