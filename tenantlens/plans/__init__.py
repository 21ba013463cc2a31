"""Reports and jobs. Each public job takes ``(spark, source_dir, **parameters)``
and returns a DataFrame; the ``build_*`` functions take a ``SourceTables``
catalog so they run as well on frames built in memory."""
