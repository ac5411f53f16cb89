"""Publishes the return report from text files: ``python -m perfledger BALANCES FLOWS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from perfledger.plans.publish import publish_text_files


def main(arguments: Sequence[str] | None = None) -> None:
    """Runs the command; any failure is raised, so the process ends with an error status."""
    parser = argparse.ArgumentParser(prog="perfledger", description="Publish balance and flow summaries and the return report.")
    parser.add_argument("balances", help="text file or folder with balance lines")
    parser.add_argument("flows", help="text file or folder with cash-flow lines")
    parser.add_argument("output", help="folder to create; it must not exist")
    paths = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("perfledger").getOrCreate()
    publish_text_files(spark, paths.balances, paths.flows, paths.output)


if __name__ == "__main__":
    main()
