"""Outputs of the ingest job: batch preview, search index, newline-delimited files and
relational tables.  Each sink is a callable ``(batch_df, batch_id)`` for
``foreachBatch`` and is idempotent per batch id where the target allows it."""
