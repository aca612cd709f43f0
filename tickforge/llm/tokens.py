"""Token ids of whole texts, fast enough for a corpus.

A byte-level BPE tokenizer never merges across the start of a white-space run that follows a
non-space character, so a text is the sequence of its ``white space + word`` chunks and equal
chunks have equal ids.  The tokenizer's model sees each distinct word once; the ids of a text are then
gathered with NumPy.  The result equals encoding the whole text at once.  Tokenizers of other
kinds encode every text whole.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, compress, islice
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Unicode's white space, which byte-level split patterns treat as \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The split pattern of byte-level BPE vocabularies: no merge crosses its matches.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[start:start + length]``."""
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0)
    index += np.repeat(starts - (ends - lengths), lengths)
    return flat[index]


def _counted(uses: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """``uses`` of each code so far, plus those in ``codes``."""
    total = np.bincount(codes, minlength=size)
    total[:len(uses)] += uses
    return total


def _white(text: str) -> int:
    """1 if a text begins with white space, plus 2 if it ends with it; empty text does both."""
    return (not text or text[0].isspace()) + 2 * (not text or text[-1].isspace())


class _Codes(dict):
    """Numbers keys in the order in which they are first seen."""

    def __missing__(self, key):
        code = self[key] = len(self)
        return code


class _Slices:
    """Slices of one growing array of ids."""

    def __init__(self):
        self.flat, self.used = np.empty(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def store(self, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Add ids to the array; returns where each of the slices that they consist of begins."""
        while self.used + len(values) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        self.flat[self.used:self.used + len(values)] = values
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(values)
        return starts

    def take(self, codes: np.ndarray) -> np.ndarray:
        """The ids of the slices with these numbers, one after the other."""
        return gather(self.flat, self.starts[codes], self.lengths[codes])

    def only(self, kept: np.ndarray) -> _Slices:
        """The slices with these numbers, renumbered from 0."""
        out = _Slices()
        out.lengths = self.lengths[kept]
        out.starts = out.store(self.take(kept), out.lengths)
        return out


class TextEncoder:
    """Encodes batches of texts, appending ``end_id`` to each; ``None`` counts as empty text.

    ``max_chunks`` bounds the memory of remembered chunks.  Beyond it, those that were used only
    once since the last time are forgotten, and encoded again if they return.
    """

    def __init__(self, tokenizer_json: str, end_id: int, max_chunks: int = 900_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.max_chunks = max_chunks
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_chunk = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not spec.get("normalizer"))
        # Byte-level models see each byte as a visible character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.visible = {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}
        self.chunks = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.codes, self.chunk_ids = _Codes(), _Slices()
        self.inner = np.empty(0, np.uint8)      # 1: begins, 2: ends with white space (or is empty)
        self.chunk_uses = np.zeros(0, np.int64)

    def _forget(self):
        """Keep what was used more than once, at most half of ``max_chunks``, most used first."""
        uses = self.chunk_uses
        kept = np.argsort(-uses, kind="stable")[:min(self.max_chunks // 2, np.count_nonzero(uses > 1))]
        keys = list(self.codes)
        self.codes = _Codes((keys[k], n) for n, k in enumerate(kept.tolist()))
        self.chunk_ids, self.inner = self.chunk_ids.only(kept), self.inner[kept]
        self.chunk_uses = np.zeros(len(self.codes), np.int64)

    def _since(self, known: int) -> list:
        """The keys after the first ``known``."""
        return list(islice(reversed(self.codes), len(self.codes) - known))[::-1]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of words that the split pattern leaves whole."""
        if not words:
            return []
        mapped = "\0".join(words).encode().decode("latin-1").translate(self.visible).split(self.visible[0])
        model = self.tokenizer.model.tokenize
        return [[token.id for token in model(word)] for word in mapped]

    def _learn(self):
        """Encode the keys seen for the first time.  A string stands for itself, after a space
        unless it begins with a line break, a 1-tuple for exactly its text, and ``None`` for the end of a text.

        A string of letters is one word.  Other strings consist of words, which are keys too, so that the
        model sees a word once whether or not a comma follows it.
        """
        known = len(self.chunk_ids.starts)
        if len(self.codes) == known:
            return
        new = self._since(known)
        plain = [key.__class__ is str and key.isalpha() for key in new]
        others, rest = [], []
        kind, inner = np.zeros(len(new), np.uint8), np.zeros(len(new), np.uint8)
        for i in np.flatnonzero(~np.array(plain)).tolist():
            key = new[i]
            text = "" if key is None else key if key.__class__ is str else key[0]
            inner[i] = _white(text)
            line = text[:1] == "\n"
            whole = " " + text if key.__class__ is str and not line else text
            if key.__class__ is str and inner[i] <= line and "\0" not in text:
                kind[i] = 1
                others.append(whole)
            else:
                kind[i] = 2
                rest.append([self.end_id] if key is None else
                            self.tokenizer.encode(whole, add_special_tokens=False).ids)
        pieces = SPLIT.findall("".join(others))
        parts = np.fromiter((self.codes[p[1:] if p[0] == " " and p[1:].isalpha() else (p,)] for p in pieces),
                            np.int64, len(pieces))
        more = self._since(known + len(new))
        kind = np.append(kind, np.zeros(len(more), np.uint8))
        self.inner = np.concatenate([self.inner, inner, np.fromiter(
            (0 if key.__class__ is str else _white(key[0]) for key in more), np.uint8, len(more))])
        words = [" " + key for key in compress(new, plain)] + [" " + k if k.__class__ is str else k[0] for k in more]
        slices = self.chunk_ids
        slices.starts, slices.lengths = (np.append(x, np.zeros(len(kind), np.int64)) for x in (slices.starts, slices.lengths))

        def store(which: int, values: np.ndarray, lengths: np.ndarray):
            at = known + np.flatnonzero(kind == which)
            slices.starts[at], slices.lengths[at] = slices.store(values, lengths), lengths

        for which, ids in (0, self._word_ids(words)), (2, rest):
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            store(which, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths)
        if others:
            lines = np.fromiter((p[0] == "\n" for p in pieces), bool, len(pieces))
            lines[1:] &= ~lines[:-1]                           # a run of line breaks may be two pieces
            spaces = np.fromiter((p[0] == " " for p in pieces), bool, len(pieces))
            store(1, slices.take(parts), np.add.reduceat(slices.lengths[parts], np.flatnonzero(lines | spaces)))
        self.chunk_uses = _counted(self.chunk_uses, parts, len(self.codes))

    def _codes_of(self, keys: list, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Numbers of the keys at ``places``, each key being looked up once."""
        codes = np.fromiter(map(self.codes.__getitem__, keys), np.int64, len(keys))
        self._learn()
        codes = codes[places]
        self.chunk_uses = _counted(self.chunk_uses, codes, len(self.codes))
        return codes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts as one array, and the offset at which each text begins (one more
        offset than texts)."""
        if not self.by_chunk:
            ids = [[*e.ids, self.end_id] for e in
                   self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
            return np.array([x for i in ids for x in i], np.uint32), offsets
        if len(self.codes) > self.max_chunks:
            self._forget()
        texts = [t or "" for t in texts]
        # Lines are chunks of their own too: cut before one or two line breaks as before a space.
        lines = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n")
        split = pc.split_pattern(pc.replace_substring(lines, " \n \n", " \n\n"), " ")
        begins = split.offsets.to_numpy()
        chunks = split.flatten().dictionary_encode()
        keys, places = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy().astype(np.int64)
        first, end = len(keys), len(keys) + len(texts)
        keys += [(keys[k],) for k in places[begins[:-1]]] + [None]
        places[begins[:-1]] = np.arange(first, end)
        codes = self._codes_of(keys, np.insert(places, begins[1:], end))
        counts = np.diff(begins) + 1
        ends = np.cumsum(counts)
        # A space inside a longer white-space run is no chunk boundary: such texts are cut by rule.
        inner = (self.inner[codes[:-1]] & 2 > 0) & (self.inner[codes[1:]] & 1 > 0)
        inner[ends[:-1] - 1] = False
        inner[ends - 2] = False
        mixed = set(np.searchsorted(ends, np.flatnonzero(inner), side="right").tolist())
        # The library gives the text of a special token that token's id, so such a text is encoded whole.
        special = {i for i, text in enumerate(texts) if any(token in text for token in self.special)}
        if mixed or special:
            parts, at = [], 0
            for i in sorted(mixed | special):
                own = self._codes_of([*((c,) for c in ([texts[i]] if i in special else self.chunks(texts[i]))), None])
                parts += [codes[at:ends[i] - counts[i]], own]
                at = ends[i]
                counts[i] = len(own)
            codes = np.concatenate([*parts, codes[at:]])
            ends = np.cumsum(counts)
        lengths = self.chunk_ids.lengths[codes]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.chunk_ids.take(codes), total[np.concatenate([[0], ends])]


def portions(texts: list, limit: int = 2_000_000, each: int = 0):
    """Slices of a batch of at most about ``limit`` characters, one text at least, so that
    working memory follows the limit and not the batch.  ``each`` is what a text costs besides its characters."""
    return _cuts((len(text or "") for text in texts), limit, each)


def _cuts(sizes: Iterable[int], limit: int, each: int = 0) -> Iterator[tuple[int, int]]:
    begin = end = total = 0
    for size in sizes:
        end += 1
        total += size + each
        if total >= limit:
            yield begin, end
            begin, total = end, 0
    if begin < end:
        yield begin, end


def column_portions(column: pa.Array, limit: int = 2_000_000) -> Iterator[tuple[int, int, list[str | None]]]:
    """Like :func:`portions` for a column of texts, with each portion's texts.  Only these become
    Python strings at a time, and Arrow gives back the memory that it no longer uses."""
    for begin, end in _cuts(pc.fill_null(pc.utf8_length(column), 0).to_pylist(), limit):
        yield begin, end, column.slice(begin, end - begin).to_pylist()
        pa.default_memory_pool().release_unused()


def worker_encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    """The encoder of this Python worker.  Workers outlive their tasks, so keeping it in
    ``sys.modules`` lets later tasks reuse the chunks that earlier ones encoded."""
    kept = sys.modules.setdefault("_tickforge_encoders", ModuleType("_tickforge_encoders"))
    key = (zlib.crc32(tokenizer_json.encode()), len(tokenizer_json), end_id)
    if getattr(kept, "key", None) != key:
        kept.key, kept.encoder = key, TextEncoder(tokenizer_json, end_id)
    return kept.encoder


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def free_encoder() -> None:
    """Forget this Python worker's encoder, whose words can fill hundreds of megabytes, before other large work."""
    sys.modules.pop("_tickforge_encoders", None)
