"""Structured Streaming jobs over landed pages.

Each job reads the landing folder as a file stream and handles every
micro-batch in ``foreachBatch``. Progress lives in the query checkpoint, so a
restart skips files already applied. Whatever a micro-batch writes is keyed
by its batch id and overwritten on a replay, so a replayed micro-batch
changes nothing. State tables sit beside the checkpoint in the run folder.
"""
