SELECT snapshot_date, region, house_with_max_square FROM (
  SELECT snapshot_date, region, address AS house_with_max_square,
         row_number() OVER (PARTITION BY snapshot_date, region ORDER BY square DESC, address ASC NULLS FIRST) AS rn
  FROM live_cleaned WHERE region IS NOT NULL AND square IS NOT NULL
) WHERE rn = 1
