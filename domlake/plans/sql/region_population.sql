WITH p AS (
  SELECT snapshot_date, region, CASE WHEN population BETWEEN 0 AND 65535 THEN population END AS population
  FROM live_cleaned
)
SELECT snapshot_date, region, count(population) AS n_with_population, CAST(sum(population) AS BIGINT) AS total_population,
       CASE WHEN count(population) > 0
            THEN ((200 * sum(population) + count(population)) // (2 * count(population))) / 100.0 END AS mean_population
FROM p GROUP BY snapshot_date, region
