"""Catalog operators for portals (domains), their published resources, and the columns of those resources."""
