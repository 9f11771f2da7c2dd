"""Structured Streaming jobs built from the same steps as the batch jobs.

Per-batch jobs write each micro-batch with ``foreachBatch`` into its own ``batch_id=N`` folder in
overwrite mode, so a retried batch replaces its output; the checkpoint makes a restart resume after
the last committed batch.  Running totals are stateful aggregations whose state lives in the
checkpoint.  Routed outputs use the Parquet file sink, whose commit log writes each record once.
"""
