"""Incremental jobs on Structured Streaming: stock-out counts, the linked patient table, archive ingest.

Each job reads appended files with a declared schema and keeps its state in the checkpoint folder,
so a restart resumes without losing or double counting rows. The keyed outputs (stock-outs per
drawer, the linked patient table) append the changed rows of each micro-batch with ``foreachBatch``
(``streaming.changelog``); the archive extract appends each batch's rows under the batch id. Either way a replayed batch rewrites its own output instead of adding twice.
"""
