"""End-to-end jobs that read stored tables and produce a result.

Every job takes a Spark session and an export folder, and returns a DataFrame. A job that writes
also takes ``output``, the root of a :class:`gridhaul.sources.store.VersionedStore`, which defaults
to a new folder under ``spark.checkpoint.dir``. Jobs never modify their input.
"""
