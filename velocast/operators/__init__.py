"""DataFrame operators: validation, features, models, tuning, stacking, profiling."""
