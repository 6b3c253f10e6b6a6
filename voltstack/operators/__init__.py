"""DataFrame-to-DataFrame operators: energy, weather, indicators, dimensions, lookups, merges, quality."""
