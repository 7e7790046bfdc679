"""tidewater: curate hourly archives of nested JSON events into partitioned tables with Spark.

The package is a set of DataFrame-in, DataFrame-out functions over stock PySpark:

* ``sources``   read raw archives, catalog tables, hourly manifests; land archive files.
* ``functions`` column expressions: exact event-time parsing, UTC calendar parts, vowels, lines.
* ``operators`` relational building blocks: curation, deduplication, reports, graphs.
* ``sinks``     Parquet appends, compaction, create/replace/overwrite/merge of catalog tables.
* ``plans``     end-to-end jobs that compose the above over a folder of tables.
* ``streaming`` the same curation as Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
