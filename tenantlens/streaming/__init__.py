"""Structured Streaming versions of the incremental counters.

Each job reads an extract folder as a file stream with the declared schema,
keeps its progress in a checkpoint under the shared folder, and writes through
``foreachBatch`` into a table where every micro-batch owns one ``_batch``
partition. A replayed batch overwrites its own partition, so a restart never
doubles rows; readers take the newest value per key.
"""
