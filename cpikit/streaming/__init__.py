"""Incremental jobs on Structured Streaming.

Arrivals are files landing in a folder (one or more per load), read with the
file stream source so progress is tracked in the query's checkpoint.  Each
sink writes a micro-batch into its own ``batch=<id>`` partitions with dynamic
partition overwrite, so a batch replayed after a crash rewrites rather than
duplicates its output; readers resolve the newest version of every key.
"""
