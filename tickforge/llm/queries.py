"""Jobs over a folder of corpus tables; each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import containment, grammar_shards, language, nearest, ngram_join, packing, page_text, search, stratified
from tickforge.llm.tokens import read_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(folder: str | None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as grammar-compressed token shards and read every document back."""
    files = grammar_shards.write_shards(table(spark, tables_dir, "documents"), tokenizer(tokenizer_dir), END_ID)
    return grammar_shards.read_shards(files)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer(tokenizer_dir), END_ID, 1024)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of five-word n-grams are at least 0.8 similar."""
    return ngram_join.ngram_join(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark items that any document contains."""
    return containment.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return search.ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def mixed_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents to shards of equal row counts and equal source mixture."""
    dealt = stratified.stratified_shards(table(spark, tables_dir, "documents"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return page_text.extract_text(pages, page_text.train(pages))
