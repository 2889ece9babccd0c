WITH tv AS (SELECT DISTINCT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, run_date FROM house_mart),
t_best AS (SELECT house_id, max(run_date) AS d FROM house_mart GROUP BY house_id),
t AS (SELECT tv.* FROM tv JOIN t_best b ON tv.house_id = b.house_id AND tv.run_date = b.d),
t_ok AS (SELECT * FROM t WHERE house_id IN (SELECT house_id FROM t GROUP BY house_id HAVING count(*) = 1)),
sv AS (SELECT DISTINCT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description FROM live_accepted WHERE snapshot_date = DATE '2026-12-01'),
s_ok AS (SELECT * FROM sv WHERE house_id IN (SELECT house_id FROM sv GROUP BY house_id HAVING count(*) = 1))
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, run_date AS as_of_date FROM t_ok WHERE house_id NOT IN (SELECT house_id FROM s_ok)
UNION ALL
SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description, DATE '2026-12-01' AS as_of_date FROM s_ok
