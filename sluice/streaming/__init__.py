"""Structured Streaming versions of the feeds.

Fact tables are read as append-only file streams. Each micro-batch is shaped by
the same batch code as the daily feeds (inside ``foreachBatch``), its typed rows
are stored under ``epoch=<id>`` with overwrite -- a replayed epoch replaces its
own output, so committed rows are neither lost nor emitted twice -- and may then
be delivered. Progress lives in the checkpoint folder.
"""

__all__ = [
]
