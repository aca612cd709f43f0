"""Ranked lexical search of many queries at once, sharing what they have in common.

Queries that use the same terms would add up the same scores again and again.  The terms of all queries are therefore
grouped by the set of queries that use them: one partial score per group and document serves them all.  Each query is then a
path in a prefix tree of groups, the most shared ones first, whose nodes are partial scores too.  Every task builds
this once and runs it over its documents in blocks, holding each query's best documents so far.

A term's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``; scores are whole numbers, so they do not depend on
the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.ngrams import LETTERS, word_hashes
from tickforge.llm.suffix_tree import LOWER, find
from tickforge.llm.tokens import portions
from tickforge.llm.work import staged

MATCHES = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "query int, doc_id long, score long"
CELLS = 4_000_000                               # partial scores that a task holds at once


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, runs of letters and digits, and where each text's terms begin."""
    return word_hashes([(t or "").encode("utf-8", "replace").translate(LOWER) for t in texts], LETTERS)


@dataclass
class SharedQueries:
    """Queries as a graph of shared sums.

    Term ``terms[i]`` adds ``times[i]`` times its score to group ``groups[i]``.  Node ``k + 1`` is node ``before[k]`` plus
    group ``adds[k]``; node 0 is zero, and query ``q`` is node ``ends[q]``."""

    terms: np.ndarray
    groups: np.ndarray
    times: np.ndarray
    before: list[int]
    adds: list[int]
    ends: np.ndarray

    @staticmethod
    def build(queries: list[np.ndarray]) -> SharedQueries:
        """``queries`` holds the numbers of each query's terms, repeats included."""
        users = defaultdict(list)                                # a term and its how-manieth use -> queries
        for query, terms in enumerate(queries):
            for term, times in Counter(terms.tolist()).items():
                for use in range(times):
                    users[term, use].append(query)
        groups, counts = {}, Counter()
        for (term, _), own in users.items():
            counts[term, groups.setdefault(tuple(own), len(groups))] += 1
        paths = [[] for _ in queries]
        for own, group in sorted(groups.items(), key=lambda g: (-len(g[0]), g[1])):
            for query in own:
                paths[query].append(group)
        nodes, before, adds, ends = {}, [], [], []
        for path in paths:
            node = 0
            for group in path:
                if (node, group) not in nodes:
                    before.append(node)
                    adds.append(group)
                    nodes[node, group] = len(before)
                node = nodes[node, group]
            ends.append(node)
        term, group = np.array(sorted(counts), np.int64).reshape(-1, 2).T
        return SharedQueries(term, group, np.array([counts[k] for k in sorted(counts)], np.int64), before, adds, np.array(ends, np.int64))

    def scores(self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """Scores of all queries (rows) for ``count`` documents, from each document's terms and their values."""
        first, last = (np.searchsorted(self.terms, terms, side=s) for s in ("left", "right"))
        uses = last - first
        entry = np.repeat(np.arange(len(terms)), uses)
        at = np.arange(len(entry)) + np.repeat(first - (np.cumsum(uses) - uses), uses)
        groups = np.zeros((max(self.adds, default=-1) + 1, count), np.int64)
        np.add.at(groups, (self.groups[at], docs[entry]), values[entry] * self.times[at])
        nodes = np.zeros((len(self.before) + 1, count), np.int64)
        for node, (before, group) in enumerate(zip(self.before, self.adds), 1):
            np.add(nodes[before], groups[group], out=nodes[node])
        return nodes[self.ends]


def best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of each query, equal scores by ``doc_id``."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], doc[kept], score[kept]


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, terms_per_pass: int = 200_000) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, above 0; equal scores by ascending ``doc_id``.  Texts
    without terms match nothing.  Documents with a NULL id count in the statistics but are not found.  Repeated documents
    are found each; repeated items count once, and items that share an id but not a text are searched each.  Items
    are sent to the tasks in passes of about ``terms_per_pass`` terms, whatever their number.
    """
    spark = docs.sparkSession
    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "item_id long, rank int, doc_id long, score long"

    def search(keys: list[int], queries: list[np.ndarray]) -> DataFrame:
        vocabulary, numbers = np.unique(np.concatenate(queries), return_inverse=True)
        shared = SharedQueries.build(np.split(numbers, np.cumsum([len(q) for q in queries])[:-1]))
        sent = spark.sparkContext.broadcast((vocabulary, shared))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = sent.value[0]
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for begin, end in portions(texts, 1_000_000):
                    hashes, begins = terms_of(texts[begin:end])
                    term = find(vocabulary, hashes)
                    doc = np.repeat(np.arange(end - begin), np.diff(begins))[term >= 0]
                    pairs, times = np.unique(doc * len(vocabulary) + term[term >= 0], return_counts=True)
                    cuts = pa.array(np.searchsorted(pairs, np.arange(end - begin + 1) * len(vocabulary)), pa.int32())
                    lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (pairs % len(vocabulary), times)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, end - begin), pa.array(np.diff(begins)), *lists],
                                                     ["doc_id", "n", "terms", "times"])

        matched = staged(documents.mapInArrow(match, MATCHES), "matched-terms")
        count, total = matched.where("n > 0").agg(F.count("*"), F.sum("n")).first()

        def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(sent.value[0]), np.int64)
            for batch in batches:
                seen += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(seen))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])

        held = matched.select("terms").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, n in held:
            weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1)))
        block = max(16, CELLS // (len(shared.before) + max(shared.adds) + 2))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shared = sent.value[1]
            found = [np.empty(0, np.int64)] * 3
            floor = np.ones(len(shared.ends), np.int64)          # what a document must reach to be among the best
            for batch in batches:
                for begin in range(0, len(batch), block):
                    part = batch.slice(begin, block)
                    ids, lengths = part.column("doc_id").to_numpy(zero_copy_only=False), part.column("n").to_numpy()
                    terms, times = part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
                    doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                    terms = terms.flatten().to_numpy()
                    size = 25 + 75 * lengths * count // total
                    values = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size[doc]))
                    scores = shared.scores(doc, terms, values, len(part))
                    query, at = np.nonzero(scores >= floor[:, None])
                    found = best(*(np.concatenate(x) for x in zip(found, (query, ids[at].astype(np.int64), scores[query, at]))), k)
                    full = np.flatnonzero(np.bincount(found[0], minlength=len(floor)) == k)
                    floor[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1]), pa.array(found[2])], ["query", "doc_id", "score"])

        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = matched.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(score, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([*enumerate(keys)], "query int, item_id long")
        return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")

    passes, keys, queries, held = [], [], [], 0
    for item, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        terms = terms_of([text])[0]
        if len(terms):
            if held and held + len(terms) > terms_per_pass:
                passes.append(search(keys, queries))
                keys, queries, held = [], [], 0
            keys.append(item)
            queries.append(terms)
            held += len(terms)
    if held:
        passes.append(search(keys, queries))
    return reduce(DataFrame.unionAll, passes) if passes else spark.createDataFrame([], schema)
