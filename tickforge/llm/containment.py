"""Find short benchmark items inside documents of any length.

The share of an item's word n-grams that a document holds (containment) says little about their
Jaccard similarity when the document is long, so MinHash is applied to parts of matching size:
items are grouped into size classes, and for each class documents are cut into overlapping windows
of two to four item lengths.  An item that shares a minimum with a window is a candidate; exact
containment in the whole document decides.  Items too short for one n-gram are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.ngrams import distinct, word_ngrams
from tickforge.llm.tokens import portions

HASHES = 32                                  # an item at 0.8 containment is missed once in a thousand
LEAKS = "doc_id long, item_id long, containment double"


def minima(hashes: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th hash function, applied to n-gram hashes."""
    factor = np.random.default_rng(k).integers(1 << 31, 1 << 32, dtype=np.uint32) | np.uint32(1)
    short = (hashes >> np.uint64(20)).astype(np.uint32)
    return (short ^ (short >> np.uint32(15)) ^ np.uint32(k * 0x9E37)) * factor


@dataclass
class ItemIndex:
    """Items by size class, with their minima sorted for each hash function."""

    keys: list = field(default_factory=list)
    sets: list = field(default_factory=list)
    classes: dict = field(default_factory=dict)     # by the power of two that is the window step in n-grams
    short: dict = field(default_factory=dict)       # by number of words: hashes and keys of items below n words

    def build(self) -> ItemIndex:
        for size, items in self.short.items():
            hashes, keys = np.array([h for h, _ in items], np.uint64), np.array([k for _, k in items], object)
            order = np.argsort(hashes)
            self.short[size] = hashes[order], keys[order]
        level = np.array([(len(s) - 1).bit_length() for s in self.sets], int)
        for c in np.unique(level):
            members = np.flatnonzero(level == c)
            tables = []
            for k in range(HASHES):
                low = np.array([minima(self.sets[i] << np.uint64(20), k).min() for i in members])
                order = np.argsort(low)
                tables.append((low[order], members[order]))
            self.classes[int(c)] = tables
        return self

    def candidates(self, grams: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per size class: its step in n-grams, and matching windows and items."""
        if not self.classes:
            return
        least, top = min(self.classes), max(self.classes)
        block = 1 << top
        padded = np.full(-(-len(grams) // block) * block, np.iinfo(np.uint32).max, np.uint32)
        found = {c: [] for c in self.classes}
        for k in range(HASHES):
            padded[:len(grams)] = minima(grams, k)
            low = padded.reshape(-1, 1 << least).min(1)
            for c in range(least, top + 1):
                if c in self.classes:
                    window = np.minimum(low, np.append(low[1:], low[-1:]))
                    values, members = self.classes[c][k]
                    first = np.searchsorted(values, window)
                    hit = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == window)
                    at = first[hit]
                    while len(hit):                  # items may share a minimum
                        found[c].append(np.stack([hit, members[at]], 1))
                        at = at + 1
                        more = (at < len(values)) & (values[np.minimum(at, len(values) - 1)] == window[hit])
                        hit, at = hit[more], at[more]
                low = low.reshape(-1, 2).min(1) if c < top else low
        for c, pairs in found.items():
            if pairs:
                pairs = np.unique(np.concatenate(pairs), axis=0)
                yield 1 << c, pairs[:, 0], pairs[:, 1]

    def short_items(self, texts: list[str | None]) -> Iterator[tuple[int, int | None]]:
        """Each text and the key of each item below ``n`` words that stands in it."""
        for size, (hashes, keys) in self.short.items():
            grams, offsets = word_ngrams(texts, size)
            first = np.searchsorted(hashes, grams)
            hit = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == grams)
            text = np.searchsorted(offsets, hit, side="right") - 1
            for t, begin in np.unique(np.stack([text, first[hit]], 1), axis=0).tolist():
                end = np.searchsorted(hashes, hashes[begin], side="right")    # items may be equal
                yield from ((t, key) for key in keys[begin:end])


def leaks_in(texts: list[str | None], index: ItemIndex, least: float, n: int) -> list[tuple[int, int, float]]:
    """(text, item's key, containment) of every item found in a text."""
    grams, offsets = word_ngrams(texts, n)
    if not len(grams):
        return []
    pairs = set()
    for step, windows, items in index.candidates(grams):
        first = np.searchsorted(offsets, windows * step, side="right") - 1
        last = np.searchsorted(offsets, np.minimum((windows + 2) * step, len(grams)) - 1, side="right") - 1
        for a, b, item in zip(first.tolist(), last.tolist(), items.tolist()):
            pairs.update((text, item) for text in range(a, b + 1))
    out, held, own = [(text, key, 1.0) for text, key in index.short_items(texts)], None, None
    for text, item in sorted(pairs):
        if text != held:
            held, own = text, np.unique(grams[offsets[text]:offsets[text + 1]] >> np.uint64(20))
        wanted = index.sets[item]
        if len(own):
            place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float((own[place] == wanted).mean())
            if share >= least:
                out.append((text, index.keys[item], share))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, n: int = 5,
               grams_per_pass: int = 5_000_000) -> DataFrame:
    """Items (``item_id``, ``text``) of which a document of ``docs`` (``doc_id``, ``text``) holds
    at least the share ``least`` of the ``n``-word sequences.

    One row per document and item: ``doc_id``, ``item_id``, ``containment``.  Case and punctuation
    do not matter.  Texts without words hold and match nothing; an item of fewer than ``n`` words
    is found wherever these words follow each other.  Items are sent to the tasks in passes of at most
    ``grams_per_pass`` n-grams (and one item at least), so what is sent does not grow with the benchmark.
    """
    spark = docs.sparkSession
    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(index: ItemIndex) -> DataFrame:
        sent = spark.sparkContext.broadcast(index.build())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                for begin, end in portions(texts, 1_000_000):
                    found = leaks_in(texts[begin:end], sent.value, least, n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[begin + t] for t, _, _ in found], pa.int64()),
                         pa.array([key for _, key, _ in found], pa.int64()),
                         pa.array([s for _, _, s in found], pa.float64())], ["doc_id", "item_id", "containment"])

        return documents.mapInArrow(run, LEAKS)

    passes, index, held = [], ItemIndex(), 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        size = len(word_ngrams([row["text"]], 1)[0])
        if not size:
            continue
        grams = distinct(*word_ngrams([row["text"]], n))[0]
        if held and held + len(grams) > grams_per_pass:
            passes.append(search(index))
            index, held = ItemIndex(), 0
        if size < n:
            index.short.setdefault(size, []).append((word_ngrams([row["text"]], size)[0][0], row["item_id"]))
        else:
            index.keys.append(row["item_id"])
            index.sets.append(grams)
        held += len(grams)
    if held:
        passes.append(search(index))
    return reduce(DataFrame.unionAll, passes) if passes else spark.createDataFrame([], LEAKS)
