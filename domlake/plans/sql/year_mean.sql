SELECT snapshot_date,
       CASE WHEN count(maintenance_year) > 0
            THEN ((200 * sum(maintenance_year) + count(maintenance_year)) // (2 * count(maintenance_year))) / 100.0 END AS mean_year
FROM live_cleaned GROUP BY snapshot_date
