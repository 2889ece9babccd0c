SELECT CAST(row_number() OVER (ORDER BY square DESC, address ASC NULLS FIRST) AS INTEGER) AS rank, address
FROM (SELECT square, address FROM house_mart WHERE square > 60 AND NOT isnan(square)
      ORDER BY square DESC, address ASC NULLS FIRST LIMIT 25)
