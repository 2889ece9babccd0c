SELECT house_id, snapshot_date, address, square FROM cleaned_all WHERE square > 60 AND NOT isnan(square)
