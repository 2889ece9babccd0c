SELECT region, address AS house_with_min_square FROM cleaned_all
