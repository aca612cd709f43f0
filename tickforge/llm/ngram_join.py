"""Join of documents on the Jaccard similarity of their word n-gram sets.

MinHash banding finds candidates: documents whose minima agree in all rows of a band share a
bucket.  Bands and rows follow from the similarity and the recall wanted.  Documents with equal
n-gram sets count as one from the start.  Buckets link their members to their smallest one, which
gives groups of possible partners; each group's full n-gram sets are then compared, in blocks, so
that no pair is ever a row and a group of any size is shared out among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import components
from tickforge.llm.ngrams import distinct, mix, segment_min, word_ngrams
from tickforge.llm.tokens import free_encoder, portions
from tickforge.llm.work import salted_join, staged

BLOCK = 1024                                       # documents on one side of a comparison
PORTION = 250_000                                  # characters whose n-grams are held at once
COMMON = 1 / 16                                    # n-grams in more of a block's documents are compared as a matrix


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity ** self.rows) ** self.bands


def banding(similarity: float, recall: float, hashes: int = 192) -> Banding:
    """The most selective banding (most rows) that finds pairs of this similarity with this
    probability within a budget of hash functions."""
    for rows in range(hashes, 0, -1):
        plan = Banding(hashes // rows, rows)
        if plan.recall(similarity) >= recall:
            return plan
    raise ValueError("the recall needs more hash functions")


def signatures(texts: list[str | None], plan: Banding, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: number of distinct n-grams, a hash of the whole set, and its band hashes."""
    grams, offsets = distinct(*word_ngrams(texts, n))
    counts = np.diff(offsets)
    some = np.flatnonzero(counts)
    whole = np.zeros(len(texts), np.uint64)
    bands = np.zeros((len(texts), plan.bands), np.uint64)
    if len(some):
        starts = offsets[some]
        mixed = mix(grams + np.uint64(1))
        whole[some] = mix(np.add.reduceat(mixed, starts) + counts[some].astype(np.uint64))
        short = (mixed >> np.uint64(32)).astype(np.uint32)
        seeds = np.random.default_rng(7).integers(1, 1 << 32, (plan.bands * plan.rows, 2), np.uint32)
        for k, (flip, factor) in enumerate(seeds):
            low = segment_min((short ^ flip) * (factor | np.uint32(1)), starts)
            band = bands[some, k // plan.rows]
            bands[some, k // plan.rows] = mix(band * np.uint64(31) + low + np.uint64(k + 1))
    return counts, whole, bands


def compare(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each set of ``left`` reaches the similarity with each set of ``right``."""
    sizes = np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(starts, append=len(grams))
    gram = np.repeat(np.arange(len(starts)), counts)
    place = np.full(len(sets), -1)
    place[right] = np.arange(len(right))
    shared = np.zeros((len(left), len(right)), np.float32)
    often = np.flatnonzero(counts > max(2, COMMON * len(sets)))
    column = np.full(len(starts), -1)
    column[often] = np.arange(len(often))
    for begin in range(0, len(often), 2048):
        width = min(2048, len(often) - begin)
        here = (column[gram] >= begin) & (column[gram] < begin + width)
        table = np.zeros((len(sets), width), np.float32)
        table[owner[here], column[gram[here]] - begin] = 1
        shared += table[left] @ table[right].T
    rare = (column < 0) & (counts > 1)
    keep = rare[gram]
    member, of = owner[keep], gram[keep]
    first = np.searchsorted(of, np.arange(len(starts) + 1))
    by_owner = np.argsort(member, kind="stable")
    bounds = np.searchsorted(member[by_owner], np.arange(len(sets) + 1))
    for row, i in enumerate(left):
        own = of[by_owner[bounds[i]:bounds[i + 1]]]
        if len(own):
            others = member[np.concatenate([np.arange(first[g], first[g + 1]) for g in own])]
            others = place[others]
            shared[row] += np.bincount(others[others >= 0], minlength=len(right))
    both = place[left] >= 0
    shared[both, place[left][both]] = sizes[left][both]
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    return shared >= similarity * union - 1e-6


def link_block(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, similarity: float):
    """Links of each document in one comparison, and the smallest document that it reaches."""
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    near = compare(sets, left, right, similarity)
    within = side.min() == side.max()
    if within:
        np.fill_diagonal(near, False)
    links = np.zeros(len(ids), np.int64)
    links[left] += near.sum(1)
    if not within:
        links[right] += near.sum(0)
    lead = ids.copy()
    while True:                                      # spread the smallest id along the links
        before = lead.copy()
        high = np.iinfo(np.int64).max
        for row, i in enumerate(left):
            lead[i] = min(lead[i], lead[right[near[row]]].min(initial=high))
        for col, j in enumerate(right):
            lead[j] = min(lead[j], lead[left[near[:, col]]].min(initial=high))
        if (lead == before).all():
            return links, lead


def ngram_join(docs: DataFrame, similarity: float = 0.8, recall: float = 0.995, n: int = 5) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by n-gram similarity.

    One row per input row: ``doc_id``; ``copy_of``, the smallest document with an equal n-gram
    set; ``n_links``, the number of different n-gram sets at least ``similarity`` similar to its
    own; and ``class_id``, the smallest document it is connected to through links or copies.
    Texts are compared in lower case without punctuation.  A text without words, or a NULL id,
    has no links and is its own class.
    """
    plan = banding(similarity, recall)
    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoder()
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION):
                counts, whole, bands = signatures(texts[begin:end], plan, n)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(begin, end - begin), pa.array(whole.astype(np.int64), mask=counts == 0),
                     pa.array(list(bands.astype(np.int64)), pa.list_(pa.int64()))], ["doc_id", "copies", "bands"])

    signed = staged(documents.mapInArrow(sign, "doc_id long, copies long, bands array<long>"), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND copies IS NOT NULL")
    firsts = usable.groupBy("copies").agg(F.min("doc_id").alias("copy_of"))
    # The first of each group of copies stands for all of them.
    lead = usable.join(firsts.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = lead.select("doc_id", F.explode("bands").alias("band"))
    shared = (buckets.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    groups = components(buckets.join(shared, "band").select("doc_id", "least"))
    groups = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION):
                sets, offsets = distinct(*word_ngrams(texts[begin:end], n))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, end - begin) for c in ("doc_id", "root", "parts")),
                     pa.array([sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["doc_id", "root", "parts", "grams"])

    parts = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = salted_join(groups, parts, ["root"], "inner", spread=F.xxhash64("node")).select(
        F.col("node").alias("doc_id"), "root", "parts")
    sets = (documents.join(members, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "root", "parts", "text")
            .mapInArrow(grams, "doc_id long, root long, parts int, grams binary"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = (sets.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .select("doc_id", "root", "grams", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in (*batches, None):
            if rows is not None:
                held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if held is None or not len(held):
                continue
            key = held[["root", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            cuts = [0, *cuts, *([len(held)] if rows is None else [])]   # the last group may go on
            out = []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if end - begin > 1:
                    group = held.iloc[begin:end]
                    found = [np.frombuffer(g, np.uint64) for g in group["grams"]]
                    ids = group["doc_id"].to_numpy()
                    out.append(np.stack([ids, *link_block(ids, found, group["own"].to_numpy(), similarity)], 1))
            held = held.iloc[cuts[-1]:]
            if out:
                yield pd.DataFrame(np.concatenate(out), columns=["doc_id", "links", "least"])

    compared = staged(blocks.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
                      .mapInPandas(verify, "doc_id long, links long, least long"), "links")
    classes = components(compared.select("doc_id", "least")).select(
        F.col("node").alias("copy_of"), F.col("root").alias("class_id"))
    links = compared.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("links").alias("n_links"))
    known = firsts.join(links, "copy_of", "left").join(classes, "copy_of", "left")
    return salted_join(signed.select("doc_id", "copies"), known, ["copies"]).select(
        "doc_id", F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
