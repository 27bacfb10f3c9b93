"""DataFrame-to-DataFrame operators: flattening, staging, loads, models, measures, checks."""
