"""Structured Streaming jobs.

Events can arrive weeks late and must still be processed, so no job uses a watermark. Each job
stores its checkpoint and tables in one directory and resumes when restarted there. A micro-batch
writes its changes using its batch ID as the table version, so replay after a failure is idempotent.

Each job has a `start_` function that returns the running query, a reader for its output, and a
`(spark, data_dir)` query function that streams all available data from a table in `data_dir`.
"""
