"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier over hashed character n-grams
predicts each bit.  A text gets the language whose codeword costs the classifiers least, each bit
weighted by how reliable its classifier was in training; when the runner-up is close, the text is
flagged as ambiguous.  A text that costs more than labelled texts kept out of training fits no
language.

Every labelled text counts: four fifths are learned from, and these and the others set how much doubt is normal.
The classifiers are fitted on means over all texts of a language and on some single texts, which show
how much texts vary; so the fit has the same size for any corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.tokens import free_encoder, portions

FEATURES = 4096
UNDETERMINED = "und"
PORTION = 1_000_000                         # characters and features held at once
MEANS = 16                                  # means over the texts of each language
KEPT_OUT = 0.2                              # share of labelled texts that are not learned from
USUAL = 0.999                               # share of texts in a language whose doubt is normal
MARGIN = 1.25                               # unseen texts may be in a little more doubt than labelled ones
LETTER = regex.compile(r"\p{L}")
PLAIN = regex.compile(r"(?<!\S)[\p{L}\p{M}'’-]+[.,;:!?]*(?!\S)")


def features(texts: list[str | None]) -> np.ndarray:
    """Each text's share of hashed two- and three-byte sequences, lower-cased."""
    data = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"".join([*data, b"\0\0"]), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    text = np.repeat(np.arange(len(data)), sizes) * FEATURES
    two = joined[:-2] * np.uint32(257) + joined[1:-1]
    three = two * np.uint32(2654435761) + joined[2:] * np.uint32(40503)
    counts = np.zeros(len(data) * FEATURES, np.int64)
    for code in (two * np.uint32(2246822519), three * np.uint32(3266489917)):
        counts += np.bincount(text + (code >> np.uint32(20)), minlength=len(counts))
    return (counts.reshape(len(data), FEATURES) / np.maximum(1, 2 * sizes)[:, None]).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 per class.  Few classes get every way to split them in two; more get
    the best of some random codes, judged by the closest pair of codewords."""
    if classes <= 6:
        splits = range(1, max(2, 1 << (classes - 1)))
        return np.array([[1 if (s << 1 | 1) >> c & 1 else -1 for s in splits] for c in range(classes)])
    rng, best = np.random.default_rng(11), None
    for _ in range(200):
        code = rng.choice([-1, 1], (classes, math.ceil(12 * math.log2(classes))))
        agreement = code @ code.T - 2 * code.shape[1] * np.eye(classes)
        if abs(code.sum(0)).max() < classes and (best is None or agreement.max() < best[0]):
            best = (agreement.max(), code)
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray                     # features x bits
    bias: np.ndarray
    trust: np.ndarray                       # weight of each bit's loss
    most_doubt: float = math.inf            # what texts in one of the languages stay below

    @staticmethod
    def fit(shares: np.ndarray, labels: list[str], weight: np.ndarray, steps: int = 300) -> LanguageModel:
        """Logistic regression for every bit at once, on features of weighted rows.  ``shares`` is standardised
        in place and in blocks, so that the fit holds it once."""
        languages = sorted(set(labels))
        code = codewords(len(languages))
        target = code[[languages.index(label) for label in labels]].astype(np.float32)
        mean = shares.mean(0)
        spread = np.concatenate([block.std(0) for block in np.array_split(shares, 16, axis=1)]) + 1e-4
        x = shares
        x -= mean
        x /= spread
        weight = (weight / weight.sum()).astype(np.float32)[:, None]
        weights, bias = np.zeros((x.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
        sizes = np.concatenate([np.square(block).sum(1) for block in np.array_split(x, 16)])
        rate = np.float32(4.0 / max(1.0, float(sizes.mean())))
        for _ in range(steps):
            pull = weight * target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
            weights += rate * (x.T @ pull - np.float32(1e-4) * weights)
            bias += rate * pull.sum(0)
        right = ((x @ weights + bias) * target > 0).mean(0)
        return LanguageModel(languages, code, (weights / spread[:, None]).astype(np.float32),
                             bias - mean / spread @ weights, np.log(right + 1e-3) - np.log(1.001 - right))

    def losses(self, shares: np.ndarray) -> np.ndarray:
        """What each bit of each language's codeword costs, by text, language and bit."""
        margins = shares @ self.weights + self.bias
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]) * self.trust

    def doubt(self, shares: np.ndarray) -> np.ndarray:
        """How badly each text fits every language.  A text between two languages is no noise: it
        may fit the bits on which the two agree instead of one whole codeword."""
        losses = self.losses(shares)
        cost = losses.sum(2) / self.trust.sum()
        if len(self.languages) < 3:
            return cost.min(1)
        best, second = np.argsort(cost, axis=1)[:, :2].T
        agreed = self.code[best] == self.code[second]
        shared = (losses[np.arange(len(best)), best] * agreed).sum(1) / np.maximum((self.trust * agreed).sum(1), 1e-9)
        return np.where(agreed.any(1), np.minimum(cost.min(1), shared), cost.min(1))

    def fits(self, texts: list[str], most_doubt: float) -> np.ndarray:
        """Whether each text is in a language.  Addresses, numbers or a change of language can put a
        clean text in doubt, so a doubtful one fits if its plain words or either half of them do."""
        fit = self.doubt(features(texts)) <= most_doubt
        for i in np.flatnonzero(~fit):
            if plain := PLAIN.findall(texts[i]):
                half = (len(plain) + 1) // 2
                parts = [" ".join(p) for p in (plain, plain[:half], plain[half:]) if p]
                fit[i] = self.doubt(features(parts)).min() <= most_doubt
        return fit

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language's index, its score (0 to 1) and its lead over the second."""
        cost = self.losses(shares).sum(2) / self.trust.sum()
        chance = np.exp(-4 * (cost - cost.min(1, keepdims=True)))
        chance /= chance.sum(1, keepdims=True)
        order = np.sort(chance, axis=1)
        second = order[:, -2] if len(self.languages) > 1 else 0
        return chance.argmax(1), order[:, -1], order[:, -1] - second


def language_means(texts: DataFrame) -> DataFrame:
    """Mean features (``shares``) over all ``texts`` (``lang``, ``text``, ``_turn``) of each language, in
    ``MEANS`` groups with ``n`` texts each.  Tasks add up their own texts first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoder()
        sums, counts = {}, Counter()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist()))
            for begin, end in portions(texts, PORTION, FEATURES):
                for key, shares in zip(keys[begin:end], features(texts[begin:end])):
                    sums[key] = sums[key] + shares if key in sums else shares.astype(np.float64)
                    counts[key] += 1
        for key, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [key[0]], "part": pa.array([key[1]], pa.int64()), "n": [counts[key]],
                                              "shares": pa.array([total], pa.list_(pa.float64()))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = {}, Counter()
        for batch in batches:
            for lang, part, n, shares in zip(*(batch.column(c) for c in ("lang", "part", "n", "shares"))):
                key = lang.as_py(), part.as_py()
                sums[key] = sums.get(key, 0) + shares.values.to_numpy()
                counts[key] += n.as_py()
        for key, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [key[0]], "n": [counts[key]],
                                              "shares": pa.array([(total / counts[key]).astype(np.float32)], pa.list_(pa.float32()))})

    grouped = texts.select("lang", F.pmod("_turn", F.lit(MEANS)).alias("part"), "text")
    return (grouped.mapInArrow(add, "lang string, part long, n long, shares array<double>").repartition("lang", "part")
            .mapInArrow(merge, "lang string, n long, shares array<float>"))


def usual_doubt(texts: DataFrame, model: LanguageModel) -> float:
    """The doubt that all but very few of ``texts`` (``text``, ``learned``) stay below, both those that the
    model learned from and the others."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION, FEATURES):
                doubt = sent.value.doubt(features(texts[begin:end]))
                yield pa.RecordBatch.from_arrays([batch.column("learned").slice(begin, end - begin), pa.array(doubt, pa.float64())],
                                                 ["learned", "doubt"])

    # Rounded values are few, so an exact percentile counts them in little memory.
    doubts = texts.select("text", "learned").mapInArrow(measure, "learned boolean, doubt double")
    usual = doubts.groupBy("learned").agg(F.percentile(F.round("doubt", 4), F.lit(USUAL)).alias("doubt"))
    return usual.agg(F.max("doubt")).first()[0]


def train(docs: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Learn from all documents of ``docs`` (``doc_id``, ``text``, ``lang``) that have both letters and a
    language; ``None`` if there are none.

    Half of the weight lies on means over all texts learned from, the other half on at most ``per_language`` single
    texts of each language, chosen by a hash.
    """
    usable = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text", F.xxhash64("doc_id", "text").alias("_turn")))
    place = F.pmod("_turn", F.lit(1 << 40)) / F.lit(float(1 << 40))
    # Rows far beyond the single texts are left out before the sort, so no task sees a language's whole text.
    early = place < F.lit(1.5 * per_language + 100) / F.col("_of")
    near = usable.join(F.broadcast(usable.groupBy("lang").agg(F.count("*").alias("_of"))), "lang").where(early)
    order = Window.partitionBy("lang").orderBy(F.pmod("_turn", F.lit(1 << 40)), "_turn")
    single = (near.dropDuplicates(["lang", "_turn"]).withColumn("_n", F.row_number().over(order))
              .where((F.col("_n") <= per_language) & ((F.col("_n") == 1) | (place < 1 - KEPT_OUT))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION, FEATURES):
                starts = pa.array(np.arange(end - begin + 1) * FEATURES, pa.int32())
                rows = pa.ListArray.from_arrays(starts, pa.array(features(texts[begin:end]).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(begin, end - begin), rows], ["lang", "shares"])

    singles = single.select("lang", "text").mapInArrow(extract, "lang string, shares array<float>")
    means = language_means(usable.where(place < 1 - KEPT_OUT))
    rows = singles.select("lang", F.lit(0).cast("long").alias("n"), "shares").union(means).toArrow()
    if not len(rows):
        return None
    n, labels = rows["n"].to_numpy(), rows["lang"].to_pylist()
    shares = np.concatenate([chunk.flatten().to_numpy() for chunk in rows["shares"].chunks]).reshape(-1, FEATURES)
    del rows                                # the driver holds the features once while it learns
    pa.default_memory_pool().release_unused()
    weight = np.where(n > 0, n / max(1, n.sum()), 1 / max(1, (n == 0).sum()))
    model = LanguageModel.fit(shares, labels, weight)
    model.most_doubt = MARGIN * usual_doubt(usable.withColumn("learned", place < 1 - KEPT_OUT), model)
    return model


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language, score and lead over the runner-up."""
    known = np.array([bool(model and t and LETTER.search(t)) for t in texts], bool)
    names, score, lead = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts))
    if known.any():
        best, score[known], lead[known] = model.predict(features([t for t, k in zip(texts, known) if k]))
        names[known] = [model.languages[b] for b in best]
    return names, score, lead


def identify(docs: DataFrame, model: LanguageModel | None, ambiguous: float = 0.1) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the runner-up's score
    is within ``ambiguous``).  A NULL text or one without letters is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION, FEATURES):
                names, score, lead = predict(sent.value, texts[begin:end])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(names, pa.string()),
                     pa.array(score), pa.array(lead < ambiguous)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean"))


def keep_identified(docs: DataFrame, model: LanguageModel | None, most_doubt: float = math.inf) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` has letters and, if there is a
    model, fits one of its languages with at most ``most_doubt``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for begin, end in portions(texts, PORTION, FEATURES):
                kept = np.array([bool(t and LETTER.search(t)) for t in texts[begin:end]], bool)
                if sent.value and most_doubt < math.inf and kept.any():
                    kept[kept] = sent.value.fits([t for t, k in zip(texts[begin:end], kept) if k], most_doubt)
                yield batch.slice(begin, end - begin).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
