WITH loads AS (
  SELECT source_file, loaded_at, min(snapshot_date) AS snapshot_date, count(*) AS n_rows
  FROM house_snapshots GROUP BY source_file, loaded_at
)
SELECT l.source_file, CAST(l.loaded_at AS TIMESTAMP) AS loaded_at, l.snapshot_date, l.n_rows,
       (epoch_us(l.loaded_at) - epoch_us(CAST(l.snapshot_date AS TIMESTAMPTZ))) / 3600000000.0 AS lag_hours,
       (epoch_us(l.loaded_at) - epoch_us(CAST(l.snapshot_date AS TIMESTAMPTZ))) / 3600000000.0 >= 24 AS is_late,
       EXISTS (SELECT 1 FROM loads o WHERE o.source_file = l.source_file AND o.loaded_at > l.loaded_at) AS superseded,
       EXISTS (SELECT 1 FROM loads o WHERE o.snapshot_date > l.snapshot_date AND o.loaded_at < l.loaded_at) AS overtaken
FROM loads l
