WITH latest AS (SELECT * FROM house_mart WHERE run_date = (SELECT max(run_date) FROM house_mart) AND square IS NOT NULL),
best AS (
  SELECT house_id, square, address,
         row_number() OVER (PARTITION BY house_id ORDER BY square DESC, address ASC NULLS FIRST) AS rn
  FROM latest
),
cand AS (SELECT house_id, address, square FROM best WHERE rn = 1 AND square > 60 AND NOT isnan(square))
SELECT CAST(row_number() OVER (ORDER BY square DESC, address ASC NULLS FIRST, house_id) AS INTEGER) AS rank, house_id, address, square
FROM (SELECT * FROM cand ORDER BY square DESC, address ASC NULLS FIRST, house_id LIMIT 25)
