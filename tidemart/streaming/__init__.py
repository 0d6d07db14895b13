"""Long-running (Structured Streaming) forms of the jobs.

Each ``start_*`` function starts one query with a checkpoint location, so a
stopped or failed query resumes where it left off: file and Kafka sources
replay from committed offsets, file sinks commit through their metadata
log, and ``foreachBatch`` writers key their output by batch id so a replayed
batch overwrites instead of duplicating.
"""
