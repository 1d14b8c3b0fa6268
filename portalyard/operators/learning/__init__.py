"""Models that infer missing catalog metadata: categories, column types, topics and column meanings."""
