"""Structured Streaming jobs over the transaction feed and the score log.

Each job reads its source as a file stream with a declared schema, keeps
its checkpoint and outputs below ``<output root>/streams/<job>/<source id>``
and runs with an ``availableNow`` trigger: it processes everything that has
arrived and stops; a later call resumes from the checkpoint.  Outputs are
exactly-once across restarts: file sinks use Spark's sink log, and
``foreachBatch`` sinks commit each batch's outputs atomically under the
batch id, so a replayed batch is recognised and skipped.
"""
