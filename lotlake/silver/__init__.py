"""Silver layer: merge both feeds into one typed table and maintain its data quality."""
