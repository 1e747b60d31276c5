"""Structured Streaming jobs that consume incoming CSV files or the change feed.

Each job stores its tables and checkpoint in one folder under ``output_dir``. By default it processes
all available data, stops and returns the stored result; rerunning it on the same folder resumes
from the checkpoint. Set ``interval`` to keep it running on a processing-time trigger.

Changes can arrive arbitrarily late, so no watermark drops them or expires state. Writes are
idempotent: a batch replayed after a restart writes the same version of each table.
"""
