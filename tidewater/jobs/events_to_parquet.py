"""Curate archive files and append them to an hour-partitioned Parquet dataset."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewater.plans.curation import curate_to_parquet


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--source_files_pattern", required=True, help="archive files or folders, as a path or glob")
    parser.add_argument("--destination_files_pattern", required=True, help="folder of the Parquet dataset")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("events-to-parquet").getOrCreate()
    curate_to_parquet(spark, options.source_files_pattern, options.destination_files_pattern)


if __name__ == "__main__":
    main()
