SELECT DISTINCT maintenance_year AS year, maintenance_year - maintenance_year % 10 AS decade
FROM cleaned_all WHERE maintenance_year IS NOT NULL
