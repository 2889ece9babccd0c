WITH houses AS (
  SELECT snapshot_date, region, house_id, address, population FROM live_accepted
  WHERE region IS NOT NULL AND population IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, region, house_id ORDER BY population DESC, address NULLS FIRST) = 1
)
SELECT snapshot_date, region,
  row_number() OVER (PARTITION BY snapshot_date, region ORDER BY population DESC, address NULLS FIRST, house_id) AS rank,
  house_id, address, population
FROM houses QUALIFY rank <= 10
