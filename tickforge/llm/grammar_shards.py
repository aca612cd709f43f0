"""Token shards compressed with a Re-Pair grammar, readable at any token offset.

Each task encodes its range of documents, in id order, and writes shard files.  In a shard, every
frequent pair of neighbouring symbols is replaced by a new symbol (a rule), again and again, until
no pair is frequent.  The file keeps the rules and how many ids each symbol expands to, so a
reader finds the symbols that cover a token range without expanding what lies before it.

Shard file, little-endian: ``RPAIR1`` and two zero bytes, five 64-bit sizes (documents, rules,
symbols, first rule's symbol, tokens), then document ids (int64), document offsets (int64, one more
than documents), null flags (uint8), rules' left and right symbols, their expansion lengths, and
the symbols (uint32 each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.tokens import column_portions, gather, worker_encoder
from tickforge.llm.work import read_file, spread_rows, staged, write_file
from tickforge.session import fresh_dir

MAGIC = b"RPAIR1\0\0"
SLOTS = 20                                    # pairs are counted in 2**SLOTS hashed slots
MIX = np.uint64(0x9E3779B97F4A7C15)           # odd multiplier of the slot hash
MANIFEST = "path string, first_id long, documents long, tokens long, symbols long, rules long"


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * MIX) >> np.uint64(64 - SLOTS)).view(np.int64)


def compress(ids: np.ndarray, least: int = 8, gain: float = 0.02) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over one shard: symbols, rules as rows (left, right), expansion lengths, and the
    symbol of the first rule.

    A round replaces every pair that occurs ``least`` times or more.  Where two such pairs
    overlap, the more frequent wins; in a run of one repeated pair every second place is taken.
    It ends when no pair is frequent or a round shortens the shard by less than ``gain``.
    """
    first = int(ids.max()) + 1 if len(ids) else 1
    symbols, rules, lengths, total = ids.astype(np.uint64), [], [np.ones(first, np.int64)], first
    shortened = 1.0
    while len(symbols) > 1 and shortened >= gain:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        slots = _slots(pairs)
        heavy = np.bincount(slots, minlength=1 << SLOTS) >= least
        places = np.flatnonzero(heavy[slots])
        pairs, slots = pairs[places], slots[places]
        kept, counts = np.unique(pairs, return_counts=True)
        kept, counts = kept[counts >= least], counts[counts >= least]
        if not len(kept):
            break
        order = np.argsort(counts, kind="stable")          # the most frequent pair keeps its slot
        table = np.zeros(1 << SLOTS, np.int32)
        table[_slots(kept[order])] = np.arange(len(kept))
        kept = kept[order]
        rank = table[slots]
        found = np.flatnonzero(kept[rank] == pairs)
        here, r = places[found], rank[found]
        # Of overlapping places the higher rank wins; equal ranks alternate from a run's start.
        touching = np.diff(here) == 1
        before, after = np.append(-1, np.where(touching, r[:-1], -1)), np.append(np.where(touching, r[1:], -1), -1)
        same = r == before
        if same.any():
            starts = np.maximum.accumulate(np.where(same, 0, np.arange(len(here))))
            even = (np.arange(len(here)) - starts) % 2 == 0
            chosen = np.flatnonzero(even & (r >= after) & ((r > before) | same))
        else:
            chosen = np.flatnonzero((r > before) & (r >= after))
        chosen = chosen[np.append(True, np.diff(here[chosen]) > 1)]
        taken = np.bincount(r[chosen], minlength=len(kept)) > 0
        used, new = np.flatnonzero(taken), (np.cumsum(taken) - 1)[r[chosen]]
        chosen = here[chosen]
        left, right = kept[used] >> np.uint64(32), kept[used] & np.uint64(0xFFFFFFFF)
        rules.append(np.stack([left, right], 1).astype(np.uint32))
        known = np.concatenate(lengths)
        lengths = [known, known[left.astype(np.int64)] + known[right.astype(np.int64)]]
        symbols[chosen] = (total + new).astype(np.uint64)
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols = symbols[stay]
        shortened = len(chosen) / len(stay)
        total += len(used)
    rules = np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)
    return symbols.astype(np.uint32), rules, np.concatenate(lengths)[first:], first


def shard_bytes(doc_ids: list[int | None], offsets: np.ndarray, ids: np.ndarray) -> tuple[bytes, int, int]:
    """The file of one shard, its number of symbols and its number of rules."""
    symbols, rules, lengths, first = compress(ids)
    sizes = np.array([len(doc_ids), len(rules), len(symbols), first, len(ids)], "<i8")
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), offsets.astype("<i8"),
             np.array([d is None for d in doc_ids], np.uint8), rules[:, 0].astype("<u4"),
             rules[:, 1].astype("<u4"), lengths.astype("<u4"), symbols.astype("<u4")]
    return b"".join([MAGIC, sizes.tobytes(), *(p.tobytes() for p in parts)]), len(symbols), len(rules)


class Shard:
    """A shard file in memory; ``tokens(begin, end)`` decodes any range of its ids."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a grammar shard")
        docs, rules, symbols, self.first, self.length = np.frombuffer(data, "<i8", 5, 8).tolist()
        at = 48

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, kind, count, at)
            at += values.nbytes
            return values

        ids, self.offsets, nulls = take("<i8", docs), take("<i8", docs + 1), take("u1", docs)
        self.doc_ids = [None if n else int(i) for i, n in zip(ids, nulls)]
        self.left, self.right = take("<u4", rules), take("<u4", rules)
        self.lengths, self.symbols = take("<u4", rules), take("<u4", symbols)
        size = np.ones(symbols, np.int64)
        above = self.symbols >= self.first
        size[above] = self.lengths[self.symbols[above] - self.first]
        self.size, self.ends = size, np.cumsum(size)

    @cached_property
    def expansions(self) -> np.ndarray:
        """The ids of every rule, one rule after the other."""
        return self._expanded(np.arange(self.first, self.first + len(self.left), dtype=np.uint32))

    def _expanded(self, part: np.ndarray) -> np.ndarray:
        while len(rules := np.flatnonzero(part >= self.first)):
            counts = np.ones(len(part), np.int64)
            counts[rules] = 2
            at = np.cumsum(counts) - counts
            wider = np.repeat(part, counts)
            wider[at[rules]] = self.left[part[rules] - self.first]
            wider[at[rules] + 1] = self.right[part[rules] - self.first]
            part = wider
        return part

    def tokens(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        end = self.length if end is None else end
        if begin >= end:
            return np.empty(0, np.uint32)
        low, high = np.searchsorted(self.ends, [begin, end - 1], side="right")
        part = self.symbols[low:high + 1]
        skip = begin - (self.ends[low - 1] if low else 0)
        if len(part) < len(self.left):                     # a short range needs few of the rules
            return self._expanded(part)[skip:skip + end - begin]
        # Plain ids follow the rules' expansions in one array, from which every symbol is a slice.
        plain, rules = np.flatnonzero(part < self.first), np.flatnonzero(part >= self.first)
        starts = np.empty(len(part), np.int64)
        starts[plain] = len(self.expansions) + np.arange(len(plain))
        starts[rules] = (np.cumsum(self.lengths, dtype=np.int64) - self.lengths)[part[rules] - self.first]
        part = gather(np.concatenate([self.expansions, part[plain]]), starts, self.size[low:high + 1])
        return part[skip:skip + end - begin]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its offset in the shard and its token ids."""
        whole, offsets = self.tokens(), self.offsets.tolist()
        for i, doc_id in enumerate(self.doc_ids):
            yield doc_id, offsets[i], whole[offsets[i]:offsets[i + 1]]


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None,
                 shard_tokens: int = 1_000_000) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them as shard files in id order.

    Returns the files: path, first id, and counts, in order of ``first_id``; each with ``start``,
    the number of tokens in all earlier files.  NULL text is empty text (its only id is
    ``end_id``); a NULL id sorts first.  A shard holds at least ``shard_tokens`` ids, except the
    last of each task; a longer document is never cut.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "token-shards")
    sent = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent.value, end_id)
        doc_ids, parts, lengths, held = [], [], [], 0

        def flush():
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            data, symbols, rules = shard_bytes(doc_ids, offsets, np.concatenate(parts))
            row = [write_file(folder, ".rpair", data), doc_ids[0], len(doc_ids), int(offsets[-1]), symbols, rules]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0]], pa.string()), *(pa.array([v], pa.int64()) for v in row[1:])],
                ["path", "first_id", "documents", "tokens", "symbols", "rules"])

        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for begin, end, texts in column_portions(batch.column("text"), 3_000_000):
                ids, offsets = encoder.encode(texts)
                doc_ids += keys[begin:end]
                parts.append(ids)
                lengths.append(np.diff(offsets))
                held += len(ids)
                if held >= shard_tokens:
                    yield flush()
                    doc_ids, parts, lengths, held = [], [], [], 0
        if doc_ids:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = staged(ordered.mapInArrow(write, MANIFEST), "token-shard-files")
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "path")
    return files.withColumn("start", F.sum("tokens").over(earlier) - F.col("tokens"))


def read_shards(files: DataFrame) -> DataFrame:
    """Decode every document of the shard files of :func:`write_shards`: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and the CRC-32 of its little-endian ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = [(d, start + at, len(ids), zlib.crc32(ids.astype("<u4", copy=False)))
                        for d, at, ids in Shard(read_file(path)).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread_rows(files.select("path", "start"), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
