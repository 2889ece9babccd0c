SELECT DISTINCT raw_maintenance_year AS maintenance_year, y3 AS year FROM cleaned_all
