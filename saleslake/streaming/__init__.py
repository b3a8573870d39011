"""Structured Streaming jobs: continuous ingest and continuously current tables.

Progress lives in each query's checkpoint folder, so a stopped query resumes
where it left off. Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes that are idempotent per batch, so a batch replayed
after a failure leaves the tables as one run would.
"""
