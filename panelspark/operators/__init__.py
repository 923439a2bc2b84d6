"""DataFrame operators: universe selection, fact resolution, features, profiles, metrics, splits."""
