"""Structured Streaming jobs over landed offer files.

Offers arrive as Parquet files in arrival (seq) order. Each job reads them with the fixed
schema, keeps its progress in a checkpoint, and applies every micro-batch through
``foreachBatch`` to versioned tables: the version number is the batch id, a version whose
commit marker exists is skipped on replay, and a row whose seq is at or below the highest
seq already applied is a re-delivery and is dropped. Together these make a stop and restart
at any point give the same result as one uninterrupted run.
"""
