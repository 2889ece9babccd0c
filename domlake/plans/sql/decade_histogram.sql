SELECT snapshot_date, maintenance_year - maintenance_year % 10 AS decade, count(*) AS count_per_decade
FROM live_cleaned WHERE maintenance_year IS NOT NULL GROUP BY 1, 2
