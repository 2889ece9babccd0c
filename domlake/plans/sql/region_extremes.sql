WITH ranked AS (
  SELECT snapshot_date, region, address,
         row_number() OVER (PARTITION BY snapshot_date, region ORDER BY square ASC, address ASC NULLS FIRST) AS rn_min,
         row_number() OVER (PARTITION BY snapshot_date, region ORDER BY square DESC, address ASC NULLS FIRST) AS rn_max
  FROM live_cleaned WHERE region IS NOT NULL AND square IS NOT NULL
)
SELECT a.snapshot_date, a.region, a.address AS house_with_min_square, b.address AS house_with_max_square
FROM ranked a JOIN ranked b ON a.snapshot_date = b.snapshot_date AND a.region = b.region
WHERE a.rn_min = 1 AND b.rn_max = 1
ORDER BY a.snapshot_date, a.region
