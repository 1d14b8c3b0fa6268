"""Entry points for write jobs. Each publishes its tables to a :class:`~portalyard.sources.store.Store` at ``out``.

Jobs are safe to interrupt at any point and rerun: readers see the last committed version, and a rerun replaces
the previous results.
"""
