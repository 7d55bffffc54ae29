"""Structured Streaming versions of the ingestion jobs.

Each stream reads a stored table's folder as a file stream, and handles every
micro-batch in ``foreachBatch`` with the same DataFrame code as the batch job.
Progress is checkpointed under the job's folder, and every batch's writes are
idempotent (replacing their own loads or versions), so a restarted query
neither loses a batch nor applies one twice with a different result.
"""
