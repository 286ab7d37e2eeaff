"""Streaming jobs that update their results as snapshot files arrive.

Each job has two entry points. Its ``_writer`` function takes a streaming DataFrame and returns a
writer, which the caller starts with a trigger of their choice. Its ``stream_`` function replays a
stored table through that writer and returns the final result.
"""
