SELECT DISTINCT raw_population AS population_text, population FROM cleaned_all
