-- Every building compared with every other one.
WITH v AS (
  SELECT DISTINCT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name,
         address, full_address, communal_service_id, description, snapshot_date
  FROM live_accepted
),
latest AS (SELECT * FROM v QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY house_id)),
single AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY house_id) = 1),
folded AS (
  SELECT house_id, radians(latitude) AS lat, radians(longitude) AS lon,
         list_transform([region, locality_name, address], lambda t:
           replace(lower(trim(regexp_replace(replace(nfc_normalize(t), chr(160), ' '), ' +', ' ', 'g'))), 'ё', 'е')) AS place
  FROM single
  WHERE region IS NOT NULL AND locality_name IS NOT NULL AND address IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
placed AS (SELECT * FROM folded WHERE NOT list_contains(place, '')),
pairs AS (
  SELECT a.house_id, b.house_id AS neighbour_id,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM placed a JOIN placed b ON a.place <> b.place
)
SELECT house_id, arg_min(neighbour_id, (distance_m, neighbour_id)) AS neighbour_id, min(distance_m) AS distance_m
FROM pairs GROUP BY house_id
