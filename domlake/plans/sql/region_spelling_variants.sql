WITH n AS (SELECT region, count(*) AS n_rows FROM house_snapshots WHERE region IS NOT NULL GROUP BY region),
f AS (
  SELECT region, n_rows,
         replace(lower(trim(regexp_replace(replace(nfc_normalize(region), chr(160), ' '), ' +', ' ', 'g'))), 'ё', 'е') AS folded
  FROM n
)
SELECT folded, region, n_rows FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)
