"""Curate archive files into a catalog table, replacing the hours they touch."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewater.plans.curation import curate_to_table


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--source_files_pattern", required=True, help="archive files or folders, as a path or glob")
    parser.add_argument("--table", default="lake.events", help="qualified name of the table, created if missing")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("events-to-table").getOrCreate()
    curate_to_table(spark, options.source_files_pattern, options.table)


if __name__ == "__main__":
    main()
