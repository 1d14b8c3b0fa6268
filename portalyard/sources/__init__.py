"""Readers and writers for input tables, download folders, versioned stores and catalog namespaces."""
