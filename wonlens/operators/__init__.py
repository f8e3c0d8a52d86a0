"""DataFrame-to-DataFrame operators: quantiles, cleaning, grouping, trends, tests, charts, checks and models."""
