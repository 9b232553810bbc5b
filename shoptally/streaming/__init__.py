"""Structured Streaming jobs whose results match the batch results, no matter how late data arrives.

Events can arrive days late, and client clocks can be years ahead. A future timestamp would advance a
watermark and cause late events to be dropped, so no job here uses one. Instead, state is either bounded by the
number of time buckets or kept on disk: in RocksDB, where a batch looks up only its own keys, or in a side table.
"""
