"""DataFrame transformations. They write no output, and flag invalid rows in a column."""
