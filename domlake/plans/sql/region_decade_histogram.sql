SELECT snapshot_date, region, maintenance_year - maintenance_year % 10 AS decade, count(*) AS n_rows
FROM live_cleaned WHERE maintenance_year IS NOT NULL GROUP BY 1, 2, 3
