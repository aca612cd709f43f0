"""Jobs over a delivery of raw YAML bar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.plans import inputs
from tickforge.sources import yaml_bars as Y


def yaml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.yaml_scan(inputs.bar_files(spark, tables_dir))


def yaml_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Y.yaml_ingest_report(inputs.bar_files(spark, tables_dir))
