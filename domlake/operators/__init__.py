"""DataFrame-to-DataFrame operators: cleaning, reports, quality checks and sketches."""
