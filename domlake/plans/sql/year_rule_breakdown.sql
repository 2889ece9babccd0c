SELECT snapshot_date,
       CASE WHEN y1 IS NOT NULL THEN 'four_digit' WHEN y2 IS NOT NULL THEN 'short_date'
            WHEN y3 IS NOT NULL THEN 'three_digit' ELSE 'none' END AS rule,
       count(*) AS n_rows
FROM live_cleaned GROUP BY 1, 2
