"""Deal documents to shards so that every shard has the corpus's mixture of sources.

Rows are shuffled by a seeded hash within their source.  A row's rank there, as a fraction of the
source's size, is its place between 0 and 1; sorted by that place, the sources interleave in
proportion, and equal cuts give shards with the same mixture and the same number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.work import ROW_KEY, buckets_for, keyed, ranked, staged


def stratified_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``, ``source``) to one of ``shards`` shards.

    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and
    ``slot`` (its place in the shard, from 0).  Shards differ by one row at most, and a source's
    share of a shard by about one row.  NULL text is empty text, and rows with a NULL source form
    a source of their own.  Only these columns are shuffled, never texts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_turn"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source")), "shard-rows")
    total = rows.count()
    buckets = buckets_for(total)
    # The hash's upper bits are its bucket, so buckets follow the shuffled order.
    place = F.floor((F.shiftright("_turn", 32) + (1 << 31)) / F.lit((1 << 32) / buckets))
    shuffled = ranked(rows.withColumn("_bucket", place), "_bucket", ["_turn", "doc_id"], group="_source", name="_rank")
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_of"))
    placed = (shuffled.drop("_bucket").join(sizes, "_source")
              .withColumn("_place", (F.col("_rank") + F.lit(0.5)) / F.col("_of"))
              .withColumn("_bucket", F.floor(F.col("_place") * buckets)))
    ordered = ranked(placed, "_bucket", ["_place", "_source", "_rank"], name="_position")
    # Shard s holds the positions from ceil(s * total / shards) on.
    shard = F.expr(f"(_position * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_position") - first)
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def write_stratified(docs: DataFrame, folder: str, shards: int, seed: int = 0) -> None:
    """Write the rows of ``docs`` to ``folder/shard=<n>``, each in the order of its slots."""
    rows = keyed(docs.drop("shard", "slot"), "stratified-rows")
    placed = stratified_shards(rows.select(F.col(ROW_KEY).alias("doc_id"), "text", "source"), shards, seed).select(
        F.col("doc_id").alias(ROW_KEY), "shard", "slot")
    (rows.join(placed, ROW_KEY).drop(ROW_KEY).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
