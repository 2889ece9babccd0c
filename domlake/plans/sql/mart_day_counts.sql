SELECT run_date, count(*) AS n_rows, count(DISTINCT house_id) AS n_houses,
       count(*) - count(DISTINCT (house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address, full_address, communal_service_id, description)) AS n_repeated
FROM house_mart GROUP BY run_date
