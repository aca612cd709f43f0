"""Turn a folder's ``documents`` into training sequences, stage by stage.

Each stage takes what its predecessor kept.  Every row is judged by its own text, also where
``doc_id`` is NULL or repeated: stages that remove documents tell rows apart by a key of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import containment, language, ngram_join, packing
from tickforge.llm.queries import END_ID, table, tokenizer
from tickforge.llm.work import ROW_KEY, keyed, staged


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and, if any are labelled, those that fit none of the labelled languages."""
    model = language.train(docs)
    return language.keep_identified(docs, model, model.most_doubt if model else math.inf)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents: the one with the smallest id, if any has one."""
    rows = keyed(docs, "similar-rows")
    groups = ngram_join.ngram_join(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    ids = rows.select(ROW_KEY, F.col("doc_id").alias("own_id"))
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", ROW_KEY))[ROW_KEY]
    kept = groups.select(F.col("doc_id").alias(ROW_KEY), "class_id").join(ids, ROW_KEY).groupBy("class_id").agg(first.alias(ROW_KEY))
    # The keys kept grow with the corpus, so they are joined in the same way at every size and never broadcast.
    return rows.join(staged(kept.select(ROW_KEY), "dissimilar").hint("merge"), ROW_KEY, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = keyed(docs, "leak-rows")
    leaks = containment.find_leaks(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), table(spark, tables_dir, "benchmark"))
    found = staged(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), "leaks")
    return rows.join(found, ROW_KEY, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 1,024 tokens."""
    return packing.pack(docs, tokenizer(None), END_ID, 1024)


STAGES = [("languages", keep_languages), ("similar_documents", drop_similar),
          ("benchmark_leaks", drop_leaks), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each stage's result for the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name)
    return docs
