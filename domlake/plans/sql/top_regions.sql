SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, region, objects_count FROM (
  SELECT snapshot_date, region, objects_count,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY objects_count DESC, region ASC NULLS FIRST) AS rank
  FROM (SELECT snapshot_date, region, count(*) AS objects_count FROM live_cleaned GROUP BY snapshot_date, region)
) WHERE rank <= 10
