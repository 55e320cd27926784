"""Source divergence against a plain Python version, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

from crowdsense.llm import divergence


def plain_audit(rows, least=3, top=200):
    docs = [(text or "", lang or "", source or "") for text, lang, source in rows]
    terms = [Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) for text, _, _ in docs]
    seen, groups = defaultdict(Counter), defaultdict(dict)
    for words, (_, lang, source) in zip(terms, docs, strict=True):
        seen[lang].update(words.keys())
        groups[lang].setdefault(source, Counter()).update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 1000000000 * (counts[t] + 1) // total for t in kept}

        q = shares(sum(sources.values(), Counter()))
        p = {s: shares(counts) for s, counts in sources.items()}
        for s, counts in sources.items():
            found = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            over = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[t] and p[s][t] > q[t]]
            for part, items in (("pair", found), ("term", sorted(over, key=lambda x: (x[0], x[1].encode()))[:top])):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1):
                    out.add((lang, s, part, item, -value, rank))
    return out


def frame(spark, rows):
    """With an extra column whose name the audit uses itself."""
    return spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(3)


def invented(rng):
    stems = ["lamp", "lampe", "lampes", "lampshade", "x" * 40, "x" * 40 + "y", "Été", "café", "ﬁn", "a", "東京"]
    rows = []
    for i in range(120):
        own = [f"w{'abcdefgh'[rng.randrange(8)]}{'klmn'[rng.randrange(4)]}" for _ in range(10)] + rng.choices(stems, k=5)
        rows.append((" ".join(own).title() if i % 3 else "-".join(own), ["en", "de", None][i % 3], rng.choice(["s1", "s2", "s3", None])))
    return [*rows, (None, "en", "empty"), ("", "fr", "a"), ("only once", "fr", "b"), (" 12 ", None, "s9"), ("rare " * 9000, "en", "s1")]


def test_audit_equals_plain_version(spark):
    rows = invented(random.Random(1))
    got = divergence.audit_sources(frame(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(plain_audit(rows))
    assert {f.name for f in got.schema} == {"lang", "source", "part", "item", "value", "rank"}
    few = divergence.audit_sources(frame(spark, rows), least=5, top=3).collect()
    assert sorted(map(tuple, few)) == sorted(plain_audit(rows, 5, 3))


def test_prefixes_are_refined_to_complete_terms(spark):
    """A prefix in enough documents doesn't keep its rare terms."""
    rows = [("en", "abcdefgh" + end, doc) for doc, end in enumerate(["", "", "", "ij", "ij", "kl", "m" * 99])]
    terms = spark.createDataFrame(rows, "lang string, term string, doc long")
    assert [tuple(r) for r in divergence.frequent_terms(terms, 3).collect()] == [("en", "abcdefgh")]


def test_tasks_hand_on_what_they_cannot_hold(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD", 4)
    rows = invented(random.Random(2))
    total = divergence.count_terms(frame(spark, [(a or "", b or "", c or "") for a, b, c in rows]), 3).groupBy().sum("n").first()[0]
    assert total == sum(len(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for text, _, _ in rows)


def test_terms_are_handed_on_once(spark):
    """By document, or by source once a task found enough documents."""
    rows = [("lamp lamp once", "en", "a"), ("lamp twice", "en", "b"), ("Lamp twice", "en", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    got = [(r.source, r.term, r.n, min(r.doc, 0)) for r in divergence.count_terms(docs, 3).collect()]
    assert sorted(got[:3]) == [("a", "once", 1, 0), ("b", "twice", 1, 0), ("b", "twice", 1, 0)]
    assert got[3:] == [("a", "lamp", 2, divergence.ENOUGH), ("b", "lamp", 2, divergence.COUNTED)]


def test_no_documents(spark):
    assert divergence.audit_sources(frame(spark, [])).collect() == []
