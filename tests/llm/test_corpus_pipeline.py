"""Which rows the corpus pipeline's stages keep.  All rows are made up for the tests."""

import random

import corpus_pipeline
from tickforge.llm import stratified


def words(rng, count, letters="aeiounrst"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


def test_rows_with_null_or_repeated_ids_are_judged_by_their_text(spark, tmp_path):
    rng = random.Random(3)
    copied, item, other, unnamed = (words(rng, 40) for _ in range(4))
    rows = [(None, copied), (7, copied), (5, copied), (5, copied), (None, unnamed), (None, unnamed),
            (None, f"{other} {item}"), (9, other), (9, item), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    key = lambda row: (str(row[0]), str(row[1]))
    kept = sorted(map(tuple, corpus_pipeline.drop_similar(spark, docs, "").collect()), key=key)
    assert kept == sorted([(5, copied), (None, unnamed), *rows[6:]], key=key)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = sorted(map(tuple, corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()), key=key)
    assert kept == sorted([*rows[:6], rows[7], *rows[9:]], key=key)


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = [(None, "a", "s"), (None, "b", "s"), (1, "c", "s"), (1, "d", None), (2, "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stratified.write_stratified(docs, f"{tmp_path}/shards", 2)
    assert sorted(r["text"] for r in spark.read.parquet(f"{tmp_path}/shards").collect()) == list("abcde")


def test_language_stage_drops_letter_noise_and_keeps_unlabelled_corpora(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdeo", "bb": "fghiju", "cc": "klmnea", "dd": "pqrsté"}
    rows = [(i, words(rng, 60, letters[lang]), lang) for i, lang in enumerate(list(letters) * 60)]
    noise = [(1000 + i, words(rng, 60, "vwxyzkbpgu"), None) for i in range(40)]
    docs = spark.createDataFrame([*rows, *noise, (2000, "12 34", None)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept.issuperset(range(240)) and len(kept) <= 244 and 2000 not in kept
    unlabelled = docs.withColumn("lang", docs["lang"].substr(100, 1)).selectExpr("doc_id", "text", "nullif(lang, '') AS lang")
    assert corpus_pipeline.keep_languages(spark, unlabelled, "").count() == 280
