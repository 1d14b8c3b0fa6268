"""Full-text search over the names and descriptions of resources and their columns."""
