"""DataFrame transformations for cleaning, features, splits, statistics and error metrics."""
