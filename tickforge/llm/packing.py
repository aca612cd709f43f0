"""Pack documents into training sequences of a fixed number of tokens, by bin completion.

Only how many documents have each length matters for the packing, and there are at most
``capacity`` lengths, so the search runs on that histogram whatever the corpus size.  It yields
fillings (the lengths in a sequence) with the number of sequences that use each.  Documents are
then numbered within their length, in parallel, and take the places of that length in turn.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.tokens import column_portions, worker_encoder
from tickforge.llm.work import buckets_for, ranked, staged

Filling = tuple[int, ...]
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing on a histogram of lengths: fillings and how often each is used."""
    bins: dict[Filling, int] = {}
    room: dict[int, set[Filling]] = {}

    def put(filling: Filling, count: int):
        bins[filling] = bins.get(filling, 0) + count
        room.setdefault(capacity - sum(filling), set()).add(filling)

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = min((r for r, f in room.items() if r >= size and f), default=None)
            if fits is None:
                each = min(capacity // size, left)
                put((size,) * each, left // each)
                left -= left // each * each
                continue
            filling = min(room[fits])
            used = min(left, bins[filling])
            bins[filling] -= used
            if not bins[filling]:
                del bins[filling]
                room[fits].discard(filling)
            put((*filling, size), used)
            left -= used
    return list(bins.items())


def undominated(filling: Filling, slack: int, counts: dict[int, int]) -> bool:
    """Whether no single unused document could replace some of the filling's documents and fill
    at least as much: such a swap never makes a packing worse."""
    used = Counter(filling)
    sums = {0: 0}                                   # sum of a subset -> fewest documents in it
    for size in filling:
        for total, n in list(sums.items()):
            sums[total + size] = min(sums.get(total + size, n + 1), n + 1)
    for total, n in sums.items():
        for size in range(total if n > 1 else total + 1, total + slack + 1):
            if size and counts.get(size, 0) > used[size]:
                return False
    return True


def fillings(room: int, counts: dict[int, int], waste: int, width: int = 4, steps: int = 1500) -> list[Filling]:
    """Undominated ways to fill ``room`` beside the largest document, least waste first.

    At most ``width`` are returned, found in at most ``steps`` steps; if they do not suffice, the
    greedy filling is returned, so every search goes on to a full packing.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    greedy, left = [], room
    for size in sizes:
        take = min(counts[size], left // size)
        greedy += [size] * take
        left -= take * size
    found, budget = [], steps
    for slack in range(min(waste, left) + 1):
        target = room - slack
        stack = [(target, 0, ())]
        while stack and budget and len(found) < width:
            budget -= 1
            need, at, chosen = stack.pop()
            if not need:
                if undominated(chosen, slack, counts):
                    found.append(chosen)
                    if len(chosen) == 1 and not slack:
                        return found                    # one exact document dominates all else
                continue
            if counts.get(need, 0) > chosen.count(need) and (not chosen or need <= chosen[-1]):
                stack.append((0, at, (*chosen, need)))
                continue
            while at < len(sizes) and (sizes[at] > need or chosen.count(sizes[at]) >= counts[sizes[at]]):
                at += 1
            if at < len(sizes):
                stack.append((need, at + 1, chosen))
                stack.append((need - sizes[at], at, (*chosen, sizes[at])))
        if found or not budget:
            break
    if tuple(greedy) not in found:
        found.append(tuple(greedy))
    return found


def complete_bins(histogram: dict[int, int], capacity: int, nodes: int = 2_000) -> list[tuple[Filling, int]]:
    """Bin completion: branch on the fillings around the largest remaining document.

    The best-fit packing is the first incumbent.  A branch ends when its sequences and the least
    number that its remaining tokens need reach the incumbent's.  A filling is used as often as
    the counts allow.  The search ends at the lower bound or after ``nodes`` branches.
    """
    best = best_fit(histogram, capacity)
    fewest = sum(n for _, n in best)
    counts = {s: n for s, n in histogram.items() if n}
    rest = sum(s * n for s, n in counts.items())
    least = max(-(-rest // capacity), sum(n for s, n in counts.items() if 2 * s > capacity))
    used, placed, branches = 0, [], []
    while fewest > least and nodes:
        nodes -= 1
        largest = max((s for s, n in counts.items() if n), default=0)
        if not largest:
            best, fewest = list(placed), used           # only branches below the incumbent get here
        options = iter(())
        if largest and used + -(-rest // capacity) < fewest:
            counts[largest] -= 1
            waste = (fewest - 1 - used) * capacity - rest
            options = iter([(largest, *f) for f in fillings(capacity - largest, counts, waste)])
            counts[largest] += 1
        branches.append(options)
        while branches:                                 # the next untried branch, undoing spent ones
            if len(placed) == len(branches):
                filling, times = placed.pop()
                used -= times
                for size in filling:
                    counts[size] += times
                    rest += size * times
            filling = next(branches[-1], None)
            if filling is None:
                branches.pop()
                continue
            times = min(counts[s] // n for s, n in Counter(filling).items())
            placed.append((filling, times))
            used += times
            for size in filling:
                counts[size] -= times
                rest -= size * times
            break
        if not branches:
            break
    return best


def places(packing: list[tuple[Filling, int]]) -> pd.DataFrame:
    """For each length, which of its documents (by number) go into which sequences: ``each``
    documents per sequence from ``sequence`` on, the first at ``offset``."""
    taken, rows, sequence = Counter(), [], 0
    for filling, times in packing:
        offset = 0
        for size, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((size, taken[size], sequence, each, offset))
            taken[size] += each * times
            offset += size * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"]).sort_values(["length", "first"])


def measure(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document: only a document longer than ``capacity`` is cut, into
    full pieces after a first one that holds the remainder."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent.value, end_id)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for begin, end, texts in column_portions(batch.column("text")):
                ids, offsets = encoder.encode(texts)
                ids, rows = ids.astype("<u4"), []
                for i, key in enumerate(keys[begin:end]):
                    low, high = int(offsets[i]), int(offsets[i + 1])
                    cut = low + ((high - low) % capacity or capacity)
                    at, piece = low, 0
                    while at < high:
                        rows.append((key, piece, at - low, cut - at, zlib.crc32(ids[at:cut])))
                        at, cut, piece = cut, cut + capacity, piece + 1
                doc, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in a sequence of at most
    ``capacity`` tokens, using few sequences.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its gapless place there).  NULL
    text is empty text: its only token is ``end_id``.  Repeated rows are packed each.  An empty
    table gives no rows.
    """
    pieces = staged(measure(docs, tokenizer_json, end_id, capacity), "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = places(complete_bins(histogram, capacity))
    first_key = (plan["length"].to_numpy(np.int64) << 44) + plan["first"].to_numpy(np.int64)
    columns = {c: plan[c].to_numpy(np.int64) for c in plan}
    buckets = buckets_for(sum(histogram.values()), least=16)
    numbered = ranked(pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))),
                      "_bucket", ["doc_id", "piece"], group="length", name="number").drop("_bucket")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = np.searchsorted(first_key, (rows["length"].to_numpy() << 44) + rows["number"].to_numpy(), side="right") - 1
            turn = rows["number"].to_numpy() - columns["first"][at]
            each = columns["each"][at]
            yield rows.drop(columns="number").assign(
                sequence_id=columns["sequence"][at] + turn // each,
                offset=columns["offset"][at] + turn % each * rows["length"].to_numpy())

    return (numbered.select(*pieces.columns, "number")
            .mapInPandas(place, f"{PIECES}, sequence_id long, offset long"))
