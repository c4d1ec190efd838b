"""tessera: Spark pipelines for retail, transit, customer, job-posting, climate,
event-relay and file-landing data.

Subpackages:
    plans      the jobs, as DataFrame functions and ``*_report(spark, tables_dir)``
    streaming  the Structured Streaming jobs (``foreachBatch`` merges, file sinks)
    operators  shared building blocks: newest row per key, partition merges,
               gap-free ordinals, skew-safe joins, connected components
    sources    tables, streams over table files, CSV folders, JDBC, HTTP
    sinks      CSV outputs, catalog registration, batched HTTP posts
    functions  column expressions
"""
