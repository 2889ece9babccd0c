SELECT run_date, region, count(*) AS n_rows, count(DISTINCT house_id) AS n_houses,
       CASE WHEN count(maintenance_year) > 0
            THEN ((200 * sum(maintenance_year) + count(maintenance_year)) // (2 * count(maintenance_year))) / 100.0 END AS mean_year
FROM house_mart GROUP BY run_date, region
