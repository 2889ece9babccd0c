SELECT house_id, snapshot_date, region, address, square FROM cleaned_all
WHERE region IS NOT NULL AND square IS NOT NULL
