"""DataFrame-in, DataFrame-out transformations, one module per domain."""
