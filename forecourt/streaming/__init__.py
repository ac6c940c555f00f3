"""Structured Streaming jobs.

Each job has three functions. ``start_*`` takes a streaming DataFrame and an output folder and returns the running
queries. With a trigger interval ``every``, such as ``"1 minute"``, they run indefinitely; without one they stop after
processing the available data. ``read_*`` returns the output so far. ``stream_*`` processes all available data in a
data directory and returns the result. Restarting on the same folder resumes from its checkpoints, without losing or
duplicating rows.

Streams that allow one day of lateness require input ordered by ``received_at``. The ``stream_*`` jobs guarantee this
regardless of the order of the feed's files.
"""
