"""Aligned tokenizers against a plain Python version, on small invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from crowdsense.llm import alignment
from crowdsense.llm.packing import read_vocabulary
from crowdsense.llm.pair_hash import PairHash, build


@pytest.fixture(scope="module")
def tokens():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], alignment.PIECES), "rb") as f:
        return alignment.Tokenizers(read_vocabulary(), f.read())


def plain_alignment(tokens, texts):
    """Results by document, from every pair of token occurrences."""
    spans, out = {}, {}
    for doc, text in texts:
        sides = []
        for encode, spell in ((tokens._a.encode_ordinary, tokens._bytes_a), (lambda t: tokens._b.encode(t[1:]), tokens._bytes_b)):
            at, side = 0, []
            for i in encode(" " + text) if text else []:
                side.append((i, at, at + len(spell[i])))
                at += len(spell[i])
            sides.append(side)
        whole = (" " + (text or "")).encode()
        same = all(b"".join(spell[i] for i, _, _ in side) == whole for side, spell in zip(sides, (tokens._bytes_a, tokens._bytes_b), strict=True))
        spans[doc] = sides if text and same else ([], [])
    links = {doc: [(a[0], b[0]) for a in x for b in y if max(a[1], b[1]) < min(a[2], b[2])] for doc, (x, y) in spans.items()}
    count = Counter(pair for pairs in links.values() for pair in set(pairs))
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for doc, (x, y) in spans.items():
        groups, start = [], 0
        for end in sorted({e for _, _, e in x} & {e for _, _, e in y}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y)))
            start = end
        out[doc] = (len(x), len(y), len(groups), len(links[doc]), sum(count[p] == highest[p[0]] for p in links[doc]), sum(count[p] for p in links[doc]), ";".join(groups))
    return out


TEXTS = [
    (1, "The unbelievable lighthouse keeper re-read antidisestablishmentarianism."), (2, "The keeper read 12345 lines\n\n  of code:\treturn x"),
    (3, "Überraschung, 東京 and 𝔘 naïve ﬁ"), (4, None), (5, ""), (6, " "), (7, " leading space"), (8, "a▁b can't be spelt back"),
    (9, "<|endoftext|> <s> </s> <unk> <0x0A>"), (10, "a\x00b"), (11, "The keeper read"), (12, "The keeper read"), (13, "x" * 3000), (14, "word " * 4000),
]


def test_alignment_equals_plain_version(spark, tokens):
    rng = random.Random(3)
    parts = ["light", "house", "keep", "er", " ", " ", "ing", "Über", "12", "."]
    texts = TEXTS + [(i, "".join(rng.choices(parts, k=60))) for i in range(100, 130)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, pair int").repartition(3)
    want = plain_alignment(tokens, texts)
    assert want[8] == want[4] == (0, 0, 0, 0, 0, 0, "") and want[9][0] > 5
    # Once in one go, once with many small buckets that take several passes.
    for sizes in ({}, {"bucket_pairs": 40, "buckets_at_once": 4}):
        got = alignment.align_tokenizers(docs, **sizes)
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "aligned"]
        assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_pair_has_its_own_number():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 300, 5000, np.int64) << 32 | rng.integers(0, 99, 5000, np.int64)).astype(np.uint64)
    parts = []
    for bucket in (0, 1, 3, 6):
        bits, sizes, own = build(keys[(keys >> np.uint64(32)) % np.uint64(7) == bucket])
        parts.append((bucket, np.packbits(bits).tobytes(), sizes, own.tobytes()))
    pairs = PairHash.joined(7, parts)
    inside = np.isin((keys >> np.uint64(32)) % np.uint64(7), [0, 1, 3, 6])
    number = pairs.numbers(keys)
    assert sorted(number[inside]) == list(range(inside.sum())) and set(number[~inside]) == {-1}
    assert (pairs.keys[number[inside]] == keys[inside]).all()
    assert set(pairs.numbers(keys + np.uint64(100))) == {-1}


def test_words_of_a_usual_task_are_aligned_once():
    """Made-up words, about two million characters of them."""
    aligned = []

    class Tokens:
        def align(self, words, write):
            aligned.extend(words)
            return words

    remembered = alignment.Remembered(Tokens(), lambda words: words, write=False)
    texts = [[f"word{part}{i:06}" for i in range(60_000)] for part in range(3)]
    for text in texts * 2:
        assert remembered([text])[text[0]] == text[0]
    assert len(aligned) == 180_000
