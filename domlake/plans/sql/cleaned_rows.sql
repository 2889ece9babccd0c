-- Shared CTEs (DuckDB): each file's latest load, and every raw row cleaned.
-- Year rules: take the first place in the text where four digits are worth
-- 1800 to 2025; else the last two digits of the first dd.dd.yy, before 25 in
-- this century; else the first three digits worth 950 to 999, plus 1000.
-- Areas in hexadecimal, which tests of the cleaning rules cover, are not read here.
latest_load AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM house_snapshots GROUP BY source_file
),
rules AS (
  SELECT *,
    [TRY_CAST(substr(maintenance_year, i, 4) AS INTEGER) for i in range(1, length(maintenance_year) - 2)
     if regexp_full_match(substr(maintenance_year, i, 4), '[0-9]+')
        AND TRY_CAST(substr(maintenance_year, i, 4) AS INTEGER) BETWEEN 1800 AND 2025][1] AS y1,
    [TRY_CAST(substr(maintenance_year, i + 6, 2) AS INTEGER) for i in range(1, length(maintenance_year) - 6)
     if regexp_full_match(substr(maintenance_year, i, 8), '[0-9]+[.][0-9][0-9][.][0-9]+')
        AND substr(maintenance_year, i + 2, 1) = '.'][1] AS short_year,
    1900 + short_year + 100 * CAST(short_year < 25 AS INTEGER) AS y2,
    1000 + [TRY_CAST(substr(maintenance_year, i, 3) AS INTEGER) for i in range(1, length(maintenance_year) - 1)
     if regexp_full_match(substr(maintenance_year, i, 3), '[0-9]+')
        AND TRY_CAST(substr(maintenance_year, i, 3) AS INTEGER) BETWEEN 950 AND 999][1] AS y3,
    regexp_replace(replace(NULLIF(square, '—'), ' ', ''), '^[\x00-\x1f]+|[\x00-\x1f]+$', '', 'g') AS square_text,
    replace(NULLIF(population, '—'), ' ', '') AS population_text
  FROM house_snapshots
),
cleaned_all AS (
  SELECT
    house_id, latitude, longitude,
    CAST(COALESCE(y1, y2, y3) AS INTEGER) AS maintenance_year,
    CASE WHEN regexp_full_match(square_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dfDF]?')
         THEN TRY_CAST(rtrim(square_text, 'dfDF') AS DOUBLE)
         WHEN regexp_full_match(lower(square_text), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE)
         WHEN regexp_full_match(lower(square_text), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE)
         WHEN lower(square_text) = 'nan' OR square_text IN ('+NaN', '-NaN') THEN CAST('nan' AS DOUBLE) END AS square,
    TRY_CAST(NULLIF(regexp_extract(population_text, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER) AS population,
    region, locality_name, address, full_address,
    TRY_CAST(NULLIF(regexp_extract(communal_service_id, '^([0-9]+(\.[0-9]+)?)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') AS DOUBLE) AS communal_service_id,
    description, snapshot_date, source_file, loaded_at,
    maintenance_year AS raw_maintenance_year, square AS raw_square,
    population AS raw_population, communal_service_id AS raw_communal_service_id,
    y1, y2, y3
  FROM rules
),
live_raw AS (
  SELECT s.* FROM house_snapshots s JOIN latest_load l ON s.source_file = l.source_file AND s.loaded_at = l.loaded_at
),
live_cleaned AS (
  SELECT c.* FROM cleaned_all c JOIN latest_load l ON c.source_file = l.source_file AND c.loaded_at = l.loaded_at
),
conformed AS (
  SELECT house_id, latitude, longitude,
    CASE WHEN maintenance_year BETWEEN 0 AND 65535 THEN maintenance_year END AS maintenance_year,
    square,
    CASE WHEN population BETWEEN 0 AND 65535 THEN population END AS population,
    region, locality_name, address, full_address, communal_service_id, description,
    snapshot_date, source_file, loaded_at,
    house_id IS NOT NULL AND house_id BETWEEN 0 AND 4294967295 AS accepted
  FROM cleaned_all
),
live_accepted AS (
  SELECT c.* FROM conformed c JOIN latest_load l ON c.source_file = l.source_file AND c.loaded_at = l.loaded_at
  WHERE c.accepted
)
