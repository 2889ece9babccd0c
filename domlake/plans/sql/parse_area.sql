SELECT DISTINCT raw_square AS square, square AS area FROM cleaned_all
