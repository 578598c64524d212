"""DataFrame transformations, independent of storage paths. Row-level ones also accept streaming DataFrames."""
