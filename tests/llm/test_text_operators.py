"""The text operators against brute force, exact round trips and held-out
accuracy, on small invented texts that include odd rows."""

import hashlib
import math
import random
import re
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdsense.config import saved
from crowdsense.llm import chat, decontamination, exact_dedup, language_id, license_scan, mixing, packing, recurrence, shingle_join, substring_dedup, toxicity
from crowdsense.llm.words import WordHash, words_of
from crowdsense.operators import components
from crowdsense.operators.components import connected_components

ODD = [(900, None), (901, ""), (902, " \t\n\x0b"), (903, "one"), (904, "one"), (905, "x" * 5000)]


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented: texts, near copies with changed words, shared passages, odd rows."""
    rng = random.Random(3)
    base = [prose(rng, n) for n in (3, 7, 12, 40, 90, 160, 300)]
    rows = list(base)
    for text in base * 3:
        words = text.split()
        for _ in range(max(1, len(words) // 60)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    rows += [prose(rng, 20) + " " + base[4] + "\n" + prose(rng, 30), base[5].upper(), base[3] + "  "]
    rng.shuffle(rows)
    return [*enumerate(rows), *ODD]


def frame(spark, rows):
    """With an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(3)


def test_components_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 40), (5, 5), (7, None)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 21)}, 30: 30, 40: 30}


def test_rounds_of_components_take_few_files(spark, monkeypatch):
    files = []

    def counted(df):
        kept = saved(df)
        files.append(kept.rdd.getNumPartitions())
        return kept

    monkeypatch.setattr(components, "saved", counted)
    links = spark.createDataFrame([(i, i + 1) for i in range(30)], "a long, b long")
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        assert set(dict(connected_components(links).collect()).values()) == {0}
    finally:
        spark.conf.set(adaptive, before)
    assert len(files) > 2 and set(files[1:]) == {1}


def test_few_links_of_near_copies_are_merged_in_one_go(spark, monkeypatch, texts):
    links = saved(spark.createDataFrame([(i, i + 1) for i in range(-3, 30)] + [(50, 40), (60, 50), (7, 3)], "a long, b long"))
    want = {**{i: -3 for i in range(-3, 31)}, 40: 40, 50: 40, 60: 40}
    for at_once in (0, 100):
        assert dict(components.components_of_saved(links, at_once).collect()) == want
    assert components.components_of_saved(links.where("a > b and a < b")).isEmpty()
    kept = []
    monkeypatch.setattr(components, "saved", lambda df: kept.append(df) or saved(df))
    shingle_join.link_similar_documents(frame(spark, texts))
    assert len(kept) == 2


def test_sketches_differ_in_no_more_cells_than_sets_do_in_shingles():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**63, 300, np.uint64)
    for own in (0, 1, 20, 200):
        sets = [np.r_[shared, rng.integers(0, 2**63, own, np.uint64)] for _ in range(2)]
        a, b = shingle_join._odd_cells(np.concatenate(sets), np.array([len(s) for s in sets])).reshape(2, -1)
        differ = int(np.bitwise_count(a ^ b).sum())
        assert differ <= 2 * own and differ >= min(own, 80)


@pytest.mark.parametrize("sketched", [400, 10])
def test_copies_left_beside_a_large_component_are_linked(spark, monkeypatch, sketched):
    """Made-up texts: many share half of their words, and pairs nearly all.
    Each meets the first one only, so the others' links are found beside it."""
    def met(sets, percent):
        first = sets.agg(F.min("doc_id").alias("b"))
        return sets.select(F.col("doc_id").alias("a")).crossJoin(first).where("a <> b")

    monkeypatch.setattr(shingle_join, "_met", met)
    monkeypatch.setattr(shingle_join, "_SKETCHED", sketched)
    rows = [(i, " ".join([f"all{k}" for k in range(60)] + [f"g{i // 2}w{k}" for k in range(40 + i % 2)])) for i in range(60)]
    rows += [(100 + i, " ".join([f"all{k}" for k in range(60)] + [f"own{i}"])) for i in range(20)]
    got = {r.doc_id: r.component_id for r in shingle_join.link_similar_documents(frame(spark, rows)).collect()}
    assert got == {i: i // 2 * 2 if i < 100 else 100 for i, _ in rows}


def test_shingle_join_counts_a_share_of_very_many_shingles(spark, monkeypatch):
    """Made-up texts: four groups of 200 words, each copy with a word changed."""
    monkeypatch.setattr(shingle_join, "_COUNTED", 100)
    rows = [(i, " ".join(f"g{i % 4}w{k}" if k != i * 4 else f"own{i}" for k in range(200))) for i in range(40)]
    got = {r.doc_id: r.component_id for r in shingle_join.link_similar_documents(frame(spark, rows)).collect()}
    assert got == {i: i % 4 for i in range(40)}


def test_shingle_join_finds_every_component(spark, texts):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}


def test_more_parts_let_no_more_sets_through(spark, monkeypatch):
    """Made-up sets: 0 to 39 share 85 of 100 members in pairs, the others none."""
    monkeypatch.setattr(recurrence, "PART", 500)
    rows = [(i, [(i // 2 if k < 85 and i < 40 else i + 100) * 1000 + k for k in range(100)]) for i in range(400)]

    def sets_of(batch):
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        yield batch["doc_id"].to_numpy(), members, np.arange(0, len(members) + 1, 100)

    df = spark.createDataFrame(rows, "doc_id long, members array<long>").repartition(3)
    got = [r.doc_id for r in recurrence.with_shared_members(df, sets_of, 40_000, 80).collect()]
    assert sorted(got) == list(range(40))


def test_repeated_windows_are_removed_exactly(spark, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(spark, texts)).collect()}
    for i, w in words.items():
        covered = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(covered))
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in covered)
    assert sum(r.n_removed for r in got.values()) > 0


def test_exact_dedup_also_when_digests_collide(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(str(tmp_path / "documents"))
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    for digest in (exact_dedup.sha256, lambda text: exact_dedup.F.length(text).cast("string")):
        rows = exact_dedup.deduplicate(spark, str(tmp_path / "documents"), digest=digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == want
    state = str(tmp_path / "state")
    exact_dedup.deduplicate(spark, str(tmp_path / "documents"), state)
    frame(spark, [(2000, "one")]).write.mode("append").parquet(str(tmp_path / "documents"))
    again = {r.doc_id: r for r in exact_dedup.deduplicate(spark, str(tmp_path / "documents"), state).collect()}
    assert (again[2000].keep_id, again[2000].group_size) == (903, 3)
    assert again[903].digest == hashlib.sha256(b"one").hexdigest()


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(5)
    item, short = prose(rng, 30, 5000), "five small words stand here"
    changed = item.split()
    changed[9] = changed[20] = "other"
    docs = [(1, prose(rng, 50) + " " + item.upper()), (2, prose(rng, 9) + " " + " ".join(changed)), (3, prose(rng, 200)), (4, "so " + short + ", yes"), *ODD]
    items = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_equal) for r in decontamination.find_benchmark_passages(frame(spark, docs), items).collect()}
    assert found == {(1, 7): (50, 30), (2, 7): (9, 28), (4, 8): (1, 5)}


def test_masks_fit_wherever_words_were_changed():
    masks = [[i for i, used in enumerate(m) if used == "1"] for m in decontamination.MASKS]
    for n in range(8, 16):
        item = np.arange(n)
        for kept in product([False, True], repeat=n):
            if sum(kept) >= min(10, n - n // 10):
                _, _, equal = decontamination.best_overlap(np.where(kept, item, -1), item, 0)
                fits = any(all(kept[at + i] for i in m) for m in masks for at in range(n - m[-1]))
                assert fits or equal < min(10, n - n // 10), kept


def test_benchmark_passages_with_many_changed_words(spark):
    """Invented: items with the places of their changed words."""
    rng = random.Random(8)
    cases = [(15, {1, 3}), (15, {3, 7, 11}), (59, set(range(3, 59, 4))), (59, set(range(5, 59, 6))), (10, {4}), (11, {5}), (30, {*range(10, 30)})]
    items = [(k, prose(rng, n, 10**6)) for k, (n, _) in enumerate(cases)]
    docs = [(k, "before it " + " ".join("other" if i in cases[k][1] else w for i, w in enumerate(text.split())) + " after it") for k, text in items]
    found = decontamination.find_benchmark_passages(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(len(cases))]


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 9), "abc"[i % 3] if i % 50 else None) for i in range(900)] + [(1000, None, "a"), (1001, "", "empty")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    rows = got.collect()
    assert sorted(rows) == sorted(got.collect()) and len(rows) == 902
    total, targets = sum(r.size for r in rows), {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size == 3 * sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 5
        assert max(r.copies for r in own) - min(r.copies for r in own if r.size or source == "empty") <= 1


def test_repeated_and_missing_ids_in_the_pipeline(spark):
    """Invented: an id on several rows, and rows without one."""
    rng = random.Random(10)
    one, other, *rest = (prose(rng, 40) for _ in range(8))
    rows = [(1, one, "a"), (1, one, "a"), (1, one, "a"), (1, other, "a"), *((None, text, "a") for text in rest)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, other, *rest])
    # A single source is taken once, whatever its ids.
    assert sorted(map(str, corpus_pipeline.mix(spark, docs, "").collect())) == sorted(map(str, docs.collect()))


def test_license_phrases_and_notices(spark):
    notice = license_scan.NOTICES[2].text.replace("any person", "everybody")
    docs = [(1, "Released under the MIT-License; GNU General Public\nLicense"), (2, "filler " * 95 + notice), (3, "mit der Licenses"), (4, "cc " * 70 + "BY"), *ODD]
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(frame(spark, docs)).collect()}
    assert got[1] == (9, 2, 3, 5, "gpl,mit", "gpl,mit", 1.0)
    assert got[2][1:6] == (0, None, None, "", "mit") and 0.8 <= got[2][6] < 1
    assert got[3] == (3, 0, None, None, "", "", 0.0)
    assert got[4] == (71, 1, 69, 69, "cc-by", "cc-by", 1.0)
    assert got[900] == got[901] == (0, 0, None, None, "", "", 0.0)


def test_license_phrases_and_blocks_against_plain_search(spark):
    """Invented texts of few words, so that phrases turn up often."""
    rng, words = random.Random(11), "gnu general public license mit apache cc by GNU License other".split()
    docs = [(i, rng.choice([" ", "-"]).join(rng.choices(words, k=rng.randrange(1, 150)))) for i in range(60)]
    docs += [(100 + i, "x " * (7 * i) + t.text + " y" * i) for i, t in enumerate(license_scan.NOTICES)]
    blocks = license_scan.find_license_blocks(frame(spark, docs)).collect()
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, docs)).collect()}
    for i, text in docs:
        said = re.findall(r"[a-z0-9]+", text.lower())
        found = [(at, t.label) for t in license_scan.PHRASES for at in range(len(said)) if said[at:at + len(t.text.split())] == t.text.split()]
        assert got[i].n_base == len(found) and got[i].base_labels == ",".join(sorted({label for _, label in found}))
        assert sorted((b.start + at, b.label) for b in blocks if b.doc_id == i and b.phrase for at in b.places) == sorted(found)
    for i, notice in enumerate(license_scan.NOTICES):
        assert max(b.share for b in blocks if b.doc_id == 100 + i and b.label == notice.label) == 1


def test_packed_rows_give_every_text_back(spark, texts):
    rows = packing.pack_documents(frame(spark, texts), row_tokens=64).collect()
    assert packing.unpack(rows) == {i: t for i, t in texts if t}
    for r in rows:
        ids, positions = (np.frombuffer(b, "<u2") for b in (r.input_ids, r.position_ids))
        assert len(ids) == len(positions) == r.cu_seqlens[-1] <= 64
        assert all(positions[a] == 0 for a in r.cu_seqlens[:-1])


def test_best_fit_decreasing():
    rng = random.Random(1)
    lengths, free = [rng.randint(0, 50) for _ in range(400)], []
    for n in sorted(filter(None, lengths), reverse=True):
        fits = [(f, i) for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits)[1]] -= n
        else:
            free.append(50 - n)
    rows = packing.pack(lengths, 50)
    assert len(rows) == len(free) and max(sum(lengths[i] for i in row) for row in rows) <= 50
    assert sorted(i for row in rows for i in row) == [i for i, n in enumerate(lengths) if n]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["lor", "em", "ip", "sum"], "bb": ["zug", "wer", "kno", "tch"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 50"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs.select("doc_id", "text").union(spark.createDataFrame([*ODD, (906, "12 !")], "doc_id long, text string")), model).collect()}
    assert all(got[i] == k for i, _, k in rows)
    assert [got[i] for i in (900, 901, 902, 906)] == ["und"] * 4


def test_languages_sum_every_way_to_cut_long_words():
    rng = random.Random(9)
    pieces = sorted({bytes([b]) for b in range(256)} | {b"abcabcabcabc", b"ab", b"ca", b"bcab"})
    long_words = ["".join(rng.choices(["abc", "cab", "b"], k=k)) for k in (2, 30, 400)]
    model = language_id.fit(pa.array([long_words[1], "b" * 90]), ["x", "y"], pieces)
    keys = language_id._PIECE.runs(language_id._BYTE[np.frombuffer(b"".join(pieces), np.uint8)], np.cumsum([0, *map(len, pieces[:-1])]), np.cumsum([*map(len, pieces)]))
    chance = {p: [Fraction(c) for c in model.chances[np.searchsorted(model.keys, k)]] for p, k in zip(pieces, keys, strict=True)}
    (words,) = words_of(pa.array([" ".join(long_words)]), "symbols")
    lattice = list(model.pieces(language_id._PIECE.prefix(language_id._BYTE[words.data]), words.start[2:], len(long_words[2])))
    sizes = dict(zip(keys.tolist(), map(len, pieces), strict=True))
    uses = model.expected(lattice, np.array([[1.0, 2.0]]))[:-1]
    assert [sizes[k] for k in model.keys.tolist()] @ uses == pytest.approx(len(long_words[2]) * np.array([1, 2]))
    for word, got in zip(long_words, model.log_chances(words, np.arange(3)), strict=True):
        for language in (0, 1):
            ways = [Fraction(1)]
            for j in range(1, len(word) + 1):
                ways.append(sum(ways[j - n] * chance[p][language] for n in range(1, min(j, 12) + 1) if (p := word[j - n:j].encode()) in chance))
            assert got[language] == pytest.approx(math.log(ways[-1].numerator) - math.log(ways[-1].denominator))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) + (" nastyword" + " " + prose(rng, 9)) * (3 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.select("doc_id", "text").union(spark.createDataFrame(ODD, "doc_id long, text string")), model).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:]]) > 0.95
    assert all(0 <= score <= 1 for score in got.values()) and got[900] < 0.5
    unlearned = toxicity.learn_toxicity(docs, docs.where("false"))
    assert all(0 <= r.score < 0.01 for r in toxicity.score_toxicity(docs, unlearned).collect())


def test_speakers_are_recovered(spark):
    """The chat turns are invented for this test."""
    rng, rows = random.Random(6), []
    for i in range(200):
        names, lines = [("User", "Bot"), ("Q", "A")][i % 2], []
        for turn in range(4):
            said = prose(rng, 6 + 20 * (turn % 2)).split(" ", 1)
            marker = "" if rng.random() < 0.05 else names[turn % 2] + ": "
            role = "assistant" if turn % 2 else "user"
            lines += [(role, True, bool(marker), marker + said[0]), (role, False, False, ("Note: " if i % 3 else "") + said[1])]
        rows.append((i, lines, "\n".join(line for *_, line in lines)))
    data = spark.createDataFrame(rows, "conv_id long, lines array<struct<role:string,begins:boolean,marked:boolean,line:string>>, transcript string")
    speakers = chat.learn_speakers(data.where("conv_id < 150"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "hello")], "conv_id long, transcript string")
    got = {r.conv_id: r for r in chat.parse_transcripts(data.select("conv_id", "transcript").union(odd), speakers).collect()}
    right = [[t.role for t in got[i].turns] == ["user", "assistant"] * 2 for i in range(150, 200)]
    assert np.mean(right) > 0.8 and got[900].turns == [] == got[901].turns and len(got[902].turns) == 1
    # Nothing is lost but the speaker markers, also where a turn opens with another word and a colon.
    for i, _, transcript in rows:
        assert " ".join(t.text for t in got[i].turns).split() == re.sub(r"(?m)^(User|Bot|Q|A): ", "", transcript).split()
    assert speakers.names == {"user", "bot", "q", "a"}
    opening = "User: hello\nhow are you on this day\nBot: well\n" + "word " * 25 + "\nUser: Note: the\nboiler is cold again this week"
    assert speakers.turns(opening)[-1] == ("user", "Note: the\nboiler is cold again this week")


def test_rare_speaker_names_are_stripped(spark, monkeypatch):
    """Invented: every chat has speakers of its own."""
    monkeypatch.setattr(chat, "MOST_MARKERS", 3)
    rng, rows = random.Random(7), []
    for i in range(60):
        names = ["".join(rng.choices("abcdefgh", k=9)) for _ in "ab"]
        rows.append((i, [(role, True, True, f"{name}: {prose(rng, n)}") for name, role, n in zip(names * 2, ("user", "assistant") * 2, (5, 40) * 2, strict=True)]))
    speakers = chat.learn_speakers(spark.createDataFrame(rows, "conv_id long, lines array<struct<role:string,begins:boolean,marked:boolean,line:string>>"))
    assert chat.RARE in speakers.names and len(speakers.marks) <= 4
    assert speakers.turns("zoe: one two\nyan: " + "word " * 40)[0] == ("user", "one two")


def test_most_likely_states_against_all_paths():
    draw = np.random.default_rng(3)
    for _ in range(20):
        first, step, score = draw.normal(size=4), draw.normal(size=(4, 4)), draw.normal(size=(5, 4))
        model = chat.Speakers(["a", "b"], first, step, {}, {}, (np.zeros(4),) * 2)
        total = {path: first[path[0]] + sum(step[a, b] for a, b in zip(path, path[1:])) + sum(score[i, s] for i, s in enumerate(path)) for path in product(range(4), repeat=5)}
        assert tuple(model.states(score)) == max(total, key=total.get)


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([*ODD, (1, "User: hello\nBot: yes")], "doc_id long, text string")
    none = language_id.learn_languages(texts.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {tuple(r)[1:] for r in language_id.identify_languages(texts, none).collect()} == {("und", 0.0)}
    speakers = chat.learn_speakers(spark.createDataFrame([], "lines array<struct<role:string,begins:boolean,marked:boolean,line:string>>"))
    assert speakers.turns("User: hello\nBot: yes") == [("unknown", "User: hello\nBot: yes")]


def test_patterns_of_two_letters_hash_apart():
    """Made up so that sums of powers are equal under every base."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    (words,) = words_of(pa.array([f"{one} {other} {one} {one.upper()}"]))
    for seed in range(3):
        a, b, again, upper = WordHash(seed)(words)
        assert a == again and len({a, b, upper}) == 3
        assert len(set(WordHash(seed, lower=True)(words))) == 2


def test_toxicity_gradients_against_differences():
    draw = np.random.default_rng(5)
    network = toxicity.Network.fresh()
    network.weights = {k: (v + draw.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in network.weights.items()}
    x, y = draw.normal(size=(6, 4, toxicity.INPUTS)), np.array([0, 1, 1, 0])

    def loss():
        z = network.logits(x)
        return np.mean(np.logaddexp(0, z) - y * z)

    for name, grad in network.gradients(x, y).items():
        weight = network.weights[name]
        for place in [tuple(draw.integers(n) for n in weight.shape) for _ in range(4)]:
            kept, sides = weight[place], []
            for change in (1e-3, -1e-3):
                weight[place] = kept + change
                sides.append(loss())
            weight[place] = kept
            assert grad[place] == pytest.approx((sides[0] - sides[1]) / 2e-3, abs=2e-4), name


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        shingle_join.link_similar_documents(none), substring_dedup.remove_repeated_passages(none), mixing.mix_sources(none),
        license_scan.scan_licenses(none), packing.pack_documents(none), decontamination.find_benchmark_passages(none, items),
    ):
        assert result.collect() == []
