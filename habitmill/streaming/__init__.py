"""Features updated incrementally from log streams.

Rows can arrive months late and still count, so no watermarks are used. Jobs with exact distinct
counts merge each micro-batch into stored tables. The others keep a small entry per key in the state
store, which should be RocksDB. Results are independent of row order, batch boundaries and
restarts.
"""
