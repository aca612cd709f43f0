"""Spelling variants: words of a corpus that differ by one character, each linked to its usual form.

Words are found through grams of variable length.  A gram is extended while more than ``common`` words share it, so
frequent grams become longer and their lists shorter.  An edit changes only the grams that reach it, and their
number is bounded for each word: a word and its variant therefore share one of their rarest grams, at nearly
the same place.  Only words that do are compared, within the join, so candidate pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.work import staged

WORD = r"[A-Za-zÀ-ÿ]+"
BEGIN, END = "\x02", "\x03"                     # mark a word's ends within its grams
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame) -> DataFrame:
    """Every word of every text (``doc_id``, ``word``), with A-Z in lower case."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def frequent_words(found: DataFrame, length: int = 5, least: int = 3) -> DataFrame:
    """Words (``word``, ``n``) of at least ``length`` characters that occur at least ``least`` times."""
    return found.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def frequent_grams(counts: DataFrame, longest: int, common: int, most: int = 1_000_000) -> dict[str, int]:
    """Grams of 2 to ``longest`` characters that more than ``common`` words share, with their numbers.

    The dictionary is sent to the tasks.  Should it exceed ``most`` grams, the least frequent ones go: lists then
    get longer, but no pair is lost."""
    marked = F.concat(F.lit(BEGIN), "word", F.lit(END)).alias("text")
    places = counts.select(marked, F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    pieces = places.select(F.explode(F.array(*[F.when(F.length("text") - F.col("at") >= n - 1, F.substring("text", F.col("at"), F.lit(n)))
                                               for n in range(2, longest + 1)])).alias("gram"))
    found = staged(pieces.where("gram IS NOT NULL").groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > common), "frequent-grams")
    while found.where(F.col("n") > common).count() > most:
        common *= 2
    return {r["gram"]: r["n"] for r in found.where(F.col("n") > common).toLocalIterator()}


def rare_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The grams of ``word``, with their places, of which every near word shares one.

    At each place begins one gram, extended while it is frequent.  An edit changes only grams that reach it; of all
    grams, as many as one edit can change, and one more, are returned, the least frequent first."""
    text, found = BEGIN + word + END, []
    reached = [0] * (len(text) + 1)                 # grams that begin, less those that have ended, by place
    for at in range(len(word) + 1):
        end = at + 2
        while end < len(text) and end - at < longest and text[at:end] in frequent:
            end += 1
        found.append((text[at:end], at))
        reached[at] += 1
        reached[end] -= 1
    changed = max(list(accumulate(reached))[1:])
    found.sort(key=lambda g: (frequent.get(g[0], 0), g))
    return found[:changed + 1]


def near_words(counts: DataFrame, shortest: int = 5, common: int = 50) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character, both ways round: ``word``, ``near`` and
    ``near_n``, how often the other one occurs.  Pairs may repeat.

    Words have at least ``shortest`` characters; grams are no longer than that, so some always survive an edit.
    """
    sent = counts.sparkSession.sparkContext.broadcast(frequent_grams(counts, shortest, common))

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [rare_grams(word, sent.value, shortest) for word in batch.column("word").to_pylist()]
            owner = pa.array([i for i, own in enumerate(grams) for _ in own], pa.int32())
            gram, at = zip(*(g for own in grams for g in own)) if len(grams) else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(owner) for c in ("word", "n")), pa.array(gram, pa.string()), pa.array(at, pa.int32())],
                                             ["word", "n", "gram", "at"])

    listed = staged(counts.select("word", "n").mapInArrow(list_grams, "word string, n long, gram string, at int"), "rare-grams")
    key = lambda longer, moved: F.xxhash64("gram", F.length("word") + longer, F.col("at") + moved)
    # The other word has the same length, or one character more before or after the shared gram.
    asked = listed.select(F.col("word").alias("one"), F.col("n").alias("one_n"), F.explode(F.array(key(0, 0), key(1, 0), key(1, 1))).alias("key"))
    other = listed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), key(0, 0).alias("key"))
    once = (F.length("one") < F.length("other")) | (F.col("one") < F.col("other"))
    pairs = asked.join(other, "key").where(once & (F.levenshtein("one", "other", 1) == 1))
    both = F.array(*[F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(f"{b}_n").alias("near_n")) for a, b in (("one", "other"), ("other", "one"))])
    return pairs.select(F.inline(both))


def spelling_variants(counts: DataFrame, shortest: int = 5, common: int = 50, ratio: int = 2) -> DataFrame:
    """Link each word of ``counts`` (``word``, unique, and ``n``) to the form that it probably stands for.

    Returns ``word``; ``form``, its most frequent near word (ties: the first in code-point order) if that occurs at least ``ratio``
    times as often, else NULL; ``root``, the end of the chain of forms; ``n``; ``n_near``, the number of near words; and
    ``form_n``.  Words of fewer than ``shortest`` characters and NULL words take no part; an empty table gives no rows.
    """
    counts = staged(counts.where(F.length("word") >= shortest).select("word", "n"), "word-counts")
    # One exchange by word serves both steps: dropping repeated pairs, and the choice among a word's near words.
    near = near_words(counts, shortest, common).repartition("word").groupBy("word", "near").agg(F.first("near_n").alias("near_n"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= F.col("n") * ratio
    linked = staged(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    # Each pass doubles the length of the chains followed; a form is more frequent than its word, so chains end.
    ends = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = staged(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not ends.where("moved").limit(1).count():
            break
        ends = ends.drop("moved")
    return linked.join(ends.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
