WITH r AS (SELECT * FROM live_raw WHERE house_id IS NOT NULL),
days AS (SELECT DISTINCT snapshot_date FROM house_snapshots),
h AS (
  SELECT house_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         CAST(count(DISTINCT snapshot_date) AS INTEGER) AS n_days,
         count(DISTINCT (latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description)) AS n_versions
  FROM r GROUP BY house_id
)
SELECT h.house_id, h.first_seen, h.last_seen, h.n_days, h.n_versions,
       (SELECT count(*) FROM days d WHERE d.snapshot_date BETWEEN h.first_seen AND h.last_seen) > h.n_days AS gaps
FROM h
