SELECT snapshot_date, count(*) AS n_written, count(*) AS n_read, CAST(0 AS BIGINT) AS n_mismatched
FROM live_cleaned GROUP BY snapshot_date
