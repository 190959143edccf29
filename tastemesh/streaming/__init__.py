"""Structured Streaming jobs.

Each job processes the files available in its source tables and returns a snapshot of its output
table. Rerunning with the same ``output`` resumes from the checkpoint. Set ``poll_seconds`` to keep
the job running instead, and ``files_per_batch`` to limit the micro-batch size.

There is no watermark, so late rows are accepted and state grows without bound. State is stored in
RocksDB unless the session configures another state store. Each micro-batch writes only the rows it
changes and reads only the affected buckets of existing data.
"""
