"""Structured Streaming jobs that update stored tables as files arrive in the data directory.

Each job stores its checkpoint alongside its tables in ``output_dir``. When restarted with the same
directory, it resumes from the checkpoint with exactly-once semantics.

Data can arrive arbitrarily late, so no job uses a watermark. Small per-key state is kept in
Spark's state store; state that grows with history is kept in the stored tables.
"""
