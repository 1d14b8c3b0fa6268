"""Tables maintained incrementally from live feeds with Structured Streaming.

The feeds deliver duplicates and rows that are days late, and no data may be dropped as a result. There are therefore
no watermarks, and state is kept in a store instead of executor memory. Every merge is idempotent and independent of
row order and batch boundaries, which gives exactly-once results across restarts.
"""
