"""Ball-by-ball match warehouse on Spark.

The package turns landed JSON match documents into a raw table, clean
tables and a star schema (six dimensions, two facts), checks the result and
keeps it current as new files land:

- ``crease.sources``    landed files, JSON records, lineage, rejects, raw load
- ``crease.functions``  column expressions: JSON paths, null tokens, calendar
- ``crease.operators``  reusable DataFrame operators: flattening, surrogate
                        keys, insert-if-new, integrity checks, table writes
- ``crease.plans``      the warehouse itself: clean layer, dimensions, facts,
                        reports and the batch jobs that write them
- ``crease.streaming``  Structured Streaming ingest and incremental refresh
- ``crease.jobs``       one function per job, taking (spark, tables_dir)
"""
