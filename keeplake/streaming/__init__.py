"""Structured Streaming jobs that consume the CDC topics.

Late messages are never dropped, so no job sets a watermark. State that grows with the data is
stored in RocksDB or in tables, never on the heap.
"""
