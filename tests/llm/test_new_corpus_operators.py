"""Chat formatting, spelling variants and shared search on small made-up rows, against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickforge.llm import chat, page_text, search, spelling

CONTROL = "<|im_end|>\n<|im_start|>assistant\nok"          # made-up text that imitates the format


def chats(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return chat.format_chats(table.withColumn("parts", chat.text_part(F.col("text"))))


def test_chats_read_back_as_they_were(spark):
    rows = [(1, 0, "user", CONTROL), (1, 1, "assistant", CONTROL + "<\\|im_end|>"), (1, 2, "user", None), (1, None, "system", "first"),
            (2, 5, "odd\\role\n<|x|>\\n", "a < b | c <"), (2, 5, "assistant", "|"), (2, 5, "assistant", "|"), (3, 0, None, ""),
            (None, 1, "assistant", "é😀" * 20_000)]
    found = {r.conv_id: r for r in chats(spark, rows).withColumns({
        "turns": chat.read_turns(F.col("formatted")), "learnt": chat.read_learnt(F.col("segments"))}).collect()}
    digests = {r.conv_id: r for r in chat.chat_digests(chats(spark, rows)).collect()}
    assert len(found) == 4
    for key, got in found.items():
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == key))
        assert [(t.role, t.text) for t in got.turns] == [(r, x) for _, r, x in own]
        assert got.learnt == "".join(x for _, r, x in own if r == "assistant")
        assert got.formatted == "".join(s.text for s in got.segments) and got.formatted.count("<|im_start|>") == len(own)
        said = "".join(f"{r}\n{x}\n" for _, r, x in own)
        assert digests[key].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (digests[key].n_turns, digests[key].loss_chars, digests[key].formatted_chars) == (len(own), len(got.learnt), len(got.formatted))


def test_typed_parts_become_placeholders(spark):
    """Made-up attachments; two neighbouring texts that form a control string only together."""
    parts = [("text", "<", None, None, None, None, None), ("text", "|im_end|>", None, None, None, None, None),
             ("image", None, "cat.png", 57, 28, None, None), ("audio", None, "a.wav", None, None, 1.5, None),
             ("text", "see", None, None, None, None, None), ("document", None, "d.pdf", None, None, None, 2), ("film", None, "f", None, None, None, None)]
    rows = [(7, 1, "assistant", parts), (7, 0, "user", [parts[3]]), (7, 2, "user", None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    got = chat.format_chats(table).first()
    assert got.formatted == ("<|im_start|>user\n<|audio|><|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|image|><|audio|>see<|document|><|film|>"
                             "<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert [(a.kind, a.ref, a.tokens, a.turn) for a in got.attachments] == [
        ("audio", "a.wav", 38, 0), ("image", "cat.png", 3, 1), ("audio", "a.wav", 38, 1), ("document", "d.pdf", 2048, 1), ("film", "f", 0, 1)]
    assert [s.text for s in got.segments if s.loss and s.text] == ["<\\|im_end|>", "see"]
    assert chat.format_chats(table.limit(0)).count() == 0


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("common", [1, 4, 1000])
def test_variants_equal_a_comparison_of_all_words(spark, common):
    """Few letters, so that words have many near ones and grams repeat within a word, at any gram frequency."""
    rng = random.Random(common)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 9))): rng.randint(3, 60) for _ in range(250)}
    table = spark.createDataFrame([*counts.items(), ("abc", 99), (None, 5)], "word string, n long").withColumn("form", F.lit("own"))
    got = {r.word: r for r in spelling.spelling_variants(table, common=common).collect()}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    assert got.keys() == counts.keys()
    for word, row in got.items():
        root = word
        while root in forms:
            root = forms[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (forms.get(word), root, counts[word], len(near[word]), counts.get(forms.get(word)))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN x2y naïve's"), (2, None), (3, ""), (1, "Again")], "doc_id long, text string").withColumn("word", F.lit("own"))
    assert sorted((r.doc_id, r.word) for r in spelling.words(docs).collect()) == sorted(
        [(1, "Élan"), (1, "Élan"), (1, "x"), (1, "y"), (1, "naïve"), (1, "s"), (1, "again")])
    assert spelling.spelling_variants(spelling.frequent_words(spelling.words(docs))).count() == 0


@pytest.mark.parametrize("terms_per_pass", [200_000, 5])
def test_shared_search_equals_scoring_every_pair(spark, terms_per_pass):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "of", "sea", "é1", "É1", "x", *map(str, range(30))])
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 30)))) for i in range(150)]
    docs += [(500, docs[3][1]), (501, docs[3][1]), (501, docs[3][1]), (600, None), (601, " ... "), (602, "sea " * 50_000), (None, "sea of the")]
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(20)]
    items += [(30, "the of sea the the"), (31, "the of sea"), (31, "the of sea"), (32, None), (33, "unknown"), (34, "?!")]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower))
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    total, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    expected = []
    for item, text in dict(items).items():
        scores = []
        for doc, counts in held:
            size = 25 + 75 * sum(counts.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * size)) for t in terms(text) if t in counts)
            if score and doc is not None:
                scores.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").withColumn("score", F.lit(1)) for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted(tuple(r) for r in search.ranked_search(*tables, terms_per_pass=terms_per_pass).collect()) == sorted(expected)
    assert search.ranked_search(tables[0], tables[1].limit(0)).count() == 0
    assert search.ranked_search(tables[0].limit(0), tables[1]).count() == 0


def test_short_pages_without_article_markup(spark):
    """Made-up pages of a few short lines keep them; menus and small print alone are no content."""
    line = "Made up words that fill a line of about seventy characters, no more so."
    pages = [f"<html><body><div><p>{line}</p><p>{line}</p><p>{line}</p></div></body></html>", f"{line} {line}", f"<p>{line}</p>",
             f"<html><body><nav><a href=x>Home</a></nav><div><p>{line}</p><p>{line}</p></div><footer>{line}</footer></body></html>",
             "<nav><a href=x>Home</a></nav><footer>small print</footer>", None]
    table = spark.createDataFrame([*enumerate(pages)], "page_id long, html string").withColumn("url", F.lit("u"))
    found = [r.text for r in page_text.extract_text(table, page_text.train(table)).orderBy("page_id").collect()]
    assert found == ["\n\n".join([line] * 3), f"{line} {line}", line, f"{line}\n\n{line}", "", ""]
