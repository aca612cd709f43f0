"""CSV exchange: the sector listing in, table exports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "COMPANY string, sector string, Symbol string"
# Text keeps its edge spaces; quotes inside text are doubled, as most CSV readers expect.
TEXT_AS_IS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sector listing CSV with a header row (CRLF line ends are fine)."""
    return spark.read.schema(LISTING_SCHEMA).options(**TEXT_AS_IS, multiLine="true").csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row, written in parallel by the executors.

    ``path`` must not exist yet: an export never replaces earlier files."""
    df.write.options(**TEXT_AS_IS).csv(path)
