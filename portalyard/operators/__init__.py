"""DataFrame transformations. They write only intermediate results, and only to the scratch directory."""
