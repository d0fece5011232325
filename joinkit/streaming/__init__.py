"""Structured Streaming jobs: counts kept current, stream joins, landed-file ingest and a request server.

Every job takes a streaming DataFrame (or a watched folder), writes through a
checkpointed query, and exposes its result as a table folder.  Sinks are
idempotent per micro-batch, so a restart from the checkpoint neither loses nor
repeats a batch.
"""
