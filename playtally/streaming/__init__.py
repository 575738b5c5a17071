"""Structured Streaming jobs that incrementally update a lake's tables as files arrive.

Events can arrive weeks late and must still be counted, so no stream uses a watermark. Without one,
Spark's state store never evicts keys, so all state is persisted in tables instead. Each micro-batch
looks up its own keys in those tables and writes only the rows that it changes.

Each ``start_*`` function takes a lake and a streaming DataFrame and returns the running query. The
``stream_*`` named queries stream a snapshot table to completion and return the stored result.
"""
