WITH m AS (
  SELECT square, address FROM house_mart
  UNION ALL
  SELECT square, address FROM live_accepted WHERE snapshot_date = DATE '2026-12-08'
)
SELECT CAST(row_number() OVER (ORDER BY square DESC, address ASC NULLS FIRST) AS INTEGER) AS rank, address
FROM (SELECT * FROM m WHERE square > 60 AND NOT isnan(square) ORDER BY square DESC, address ASC NULLS FIRST LIMIT 25)
