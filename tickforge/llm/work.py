"""Shared steps of the corpus operators: staged tables, distributed ranks, joins on hot keys, and
files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import math
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.session import fresh_dir

ROW_KEY = "_row_key"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back, so that later steps
    (and retries after a lost executor) start from stored rows instead of repeating the work."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame, purpose: str) -> DataFrame:
    """Give every row a key of its own in a stored table, so that the key stays the same however
    often the table is read.  Joins on it neither lose rows with NULL ids nor multiply repeated ones."""
    return staged(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), purpose)


def buckets_for(rows: int, rows_per_bucket: int = 200_000, least: int = 64) -> int:
    """How many buckets keep one bucket's rows within a task, whatever the table's size."""
    return max(least, math.ceil(rows / rows_per_bucket))


def ranked(df: DataFrame, bucket: str, order: list, group: str | None = None,
           name: str = "rank") -> DataFrame:
    """Add each row's 0-based position in the order (``bucket``, ``order``), per ``group``.

    A window over a whole group would put a hot group into one task.  Rows are ranked within
    buckets instead, and each bucket starts where the counts of the earlier ones end.  ``group``
    and ``bucket`` hold no NULLs.
    """
    keys = [group, bucket] if group else [bucket]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(F.col(group) if group else F.lit(0)).orderBy(bucket)
    bases = counts.select(*keys, (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_base"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1
    return (df.withColumn("_local", local).join(bases, keys)
            .withColumn(name, F.col("_local") + F.col("_base")).drop("_local", "_base"))


def salted_join(rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
                salts: int = 16, spread: Column | None = None) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique keys when one key may hold a third of all rows:
    the hot key's rows go to ``salts`` tasks, each with its own copy of the lookup row."""
    part = F.pmod(spread if spread is not None else F.monotonically_increasing_id(), F.lit(salts))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (rows.withColumn("_salt", part.cast("int")).join(copies, [*on, "_salt"], how)
            .drop("_salt"))


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """One task for about each row of a small work list (such as a list of files)."""
    return df.repartition(max(1, min(df.count(), 100_000)), key)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI; works in tasks and on the driver."""
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, suffix: str, data: bytes) -> str:
    """Write one file under a name no other task or attempt uses; returns its URI.  A retried
    task leaves its first file unlisted, and readers only open listed files."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return f"{folder.rstrip('/')}/{name}"


def read_file(uri: str) -> bytes:
    system, path = open_folder(uri)
    with system.open_input_stream(path, compression=None) as source:
        return source.read()
