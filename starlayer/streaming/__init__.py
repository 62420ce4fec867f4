"""Structured Streaming jobs over arriving export files.

Sources are folders that receive files; every stream declares its all-text schema (no inference on
a stream) and keeps its progress in a checkpoint folder, so a stopped job restarts where it left
off. File sinks are exactly-once through their commit log; ``foreachBatch`` sinks are written so
that replaying a batch id gives the same result.
"""
