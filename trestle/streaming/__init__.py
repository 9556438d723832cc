"""Streaming and incremental forms of the jobs.

Streams are Structured Streaming queries over file sources with declared
schemas. Their results go to a :class:`~trestle.operators.VersionedTable`
through ``foreachBatch``: each micro-batch writes its version in its own folder,
and the checkpoint records which batches are done, so a restart neither loses
nor repeats rows. No watermark is set, because late rows of any earlier date
must still change the result. The aggregating streams keep one state row per
output key; the running-dose stream keeps its received rows in storage and
recomputes the locations each micro-batch touches.
"""
