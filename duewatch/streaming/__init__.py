"""Streaming jobs that watch input directories for new files and update tables incrementally.

Invoice versions can arrive many weeks late and must never be dropped, so a watermark cannot bound
executor state. Each job stores its state in tables in its own output directory instead, where it
is the only writer. Micro-batch processing is idempotent.

By default, a job processes all available data, stops, and returns its table. When restarted with
the same ``out_dir``, it resumes from its checkpoint. Pass ``Pace(interval=...)`` to keep
it running.
"""
