"""DataFrame operators: extraction, labels, profile, features, preparation, outliers, models."""
