"""Structured Streaming jobs: each arriving file is applied once, surviving restarts.

Every job reads a folder as a file stream, processes micro-batches with
``foreachBatch`` and commits through the warehouse's keyed, all-or-nothing
writes.  Spark's checkpoint records which files were planned into which
batch; the warehouse's ledgers record what was applied.  A batch replayed
after a failure finds its work already committed and changes nothing.
"""
