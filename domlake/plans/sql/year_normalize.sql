SELECT DISTINCT raw_maintenance_year AS maintenance_year, maintenance_year AS year FROM cleaned_all
