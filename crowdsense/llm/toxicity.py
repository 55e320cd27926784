"""Toxicity: a bidirectional gated recurrent network with attention pooling,
run over all overlapping windows of a text.

The network reads a window word by word, in both directions. A word comes in
twice: by itself, and through its character runs, so that misspelt and
inflected forms count too. Both inputs are how much more often the word, or a
run of characters, occurs in toxic than in other labelled texts; the network
learns what to make of them together. It is small, trained in numpy on a
bounded sample, and a text's score is that of its worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import texts_of
from crowdsense.llm.words import Rolling, WordCache, WordHash, Words, words_of

SAMPLE_PER_LABEL = 1500  # labelled texts of each kind that are learned from
SAMPLE_BYTES = 16 << 20  # and what they hold at most
WINDOW, STEP = 48, 24  # words
RUNS = (5, 8)  # bytes of a character run
UNITS, INPUTS = 8, 1 + 2 * len(RUNS)
SLOTS = 18  # log2 of the hashed entries of each table of inputs

_WORD = WordHash(51)
_BYTES, _RUN = WordHash(52)._byte, Rolling(53)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS)).astype(np.int64)


def character_runs(words: Words, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of ``size`` bytes of the words at ``at``, a space on
    either side included, and where each word's begin."""
    lengths = words.end[at] - words.start[at] + 2
    first = np.r_[0, np.cumsum(lengths)]
    source = np.arange(first[-1]) - np.repeat(first[:-1] + 1 - words.start[at], lengths)
    data = np.take(words.data, source, mode="clip")
    data[first[:-1]] = data[first[1:] - 1] = 0x20
    counts = np.maximum(lengths - size + 1, 1)
    begins = np.r_[0, np.cumsum(counts)]
    start = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    end = np.minimum(start + size, np.repeat(first[1:], counts))
    return _slots(_RUN.runs(_BYTES[data], start, end)), begins[:-1]


def texts_with(slots: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many toxic and how many other texts have each slot."""
    pairs = np.unique(slots * np.int64(len(toxic)) + text)
    slot, label = pairs // len(toxic), toxic[pairs % len(toxic)]
    return np.stack([np.bincount(slot[label == x], minlength=1 << SLOTS) for x in (True, False)])


def leaning(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each slot, how much its share of toxic texts exceeds that of the
    others (log odds), drawn to 0 the fewer texts have it."""
    bad, good = counts
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    return (odds * np.clip(bad + good - 4, 0, None) / (bad + good + 12)).astype(np.float32)


@dataclass
class Network:
    """Parameters by name; f and b: reading forwards and backwards."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        draw = np.random.default_rng(seed)
        shapes = {f"{d}{k}": s for d in "fb" for k, s in (("x", (INPUTS, 3 * UNITS)), ("h", (UNITS, 3 * UNITS)), ("c", (3 * UNITS,)))}
        shapes |= {"look": (2 * UNITS,), "out": (2 * UNITS,), "bias": (1,)}
        return cls({k: (draw.normal(0, 0.3, s) * (k[-1] != "c") * (k != "bias")).astype(np.float32) for k, s in shapes.items()})

    def read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each word of windows ``x`` (word, window, input)."""
        u, n = UNITS, len(x)
        ahead = x @ self.weights[way + "x"] + self.weights[way + "c"]
        states = np.zeros((n, x.shape[1], u), np.float32)
        state, recur = np.zeros((x.shape[1], u), np.float32), self.weights[way + "h"]
        for t in range(n) if way == "f" else range(n - 1, -1, -1):
            back = state @ recur
            gates = _sigmoid(ahead[t, :, : 2 * u] + back[:, : 2 * u])
            update, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(ahead[t, :, 2 * u:] + reset * back[:, 2 * u:])
            if keep is not None:
                keep.append((t, state, update, reset, new, back[:, 2 * u:]))
            state = states[t] = update * state + (1 - update) * new
        return states

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = states @ self.weights["look"]
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = (states * share[:, :, None]).sum(0)
        return pooled @ self.weights["out"] + self.weights["bias"], share, pooled

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.pool(np.concatenate([self.read(x, "f"), self.read(x, "b")], 2))[0]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss of windows ``x`` with labels ``y``."""
        u, steps = UNITS, {"f": [], "b": []}
        states = np.concatenate([self.read(x, way, steps[way]) for way in "fb"], 2)
        logit, share, pooled = self.pool(states)
        w, error = self.weights, ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        on_pooled = error[:, None] * w["out"]
        on_look = share * ((states - pooled) * on_pooled).sum(2)
        grads["look"] = np.einsum("tn,tnu->u", on_look, states)
        on_states = share[:, :, None] * on_pooled + on_look[:, :, None] * w["look"]
        for way, part in (("f", slice(0, u)), ("b", slice(u, 2 * u))):
            gx, gh, gc = (np.zeros_like(w[way + k]) for k in "xhc")
            later = np.zeros((x.shape[1], u), np.float32)
            for t, before, update, reset, new, back in reversed(steps[way]):
                on = on_states[t, :, part] + later
                on_new = on * (1 - update) * (1 - new**2)
                on_update = on * (before - new) * update * (1 - update)
                on_reset = on_new * back * reset * (1 - reset)
                ahead = np.concatenate([on_update, on_reset, on_new], 1)
                recur = np.concatenate([on_update, on_reset, on_new * reset], 1)
                gx += x[t].T @ ahead
                gh += before.T @ recur
                gc += ahead.sum(0)
                later = on * update + recur @ w[way + "h"].T
            grads |= {way + "x": gx, way + "h": gh, way + "c": gc}
        return grads


@dataclass
class Model:
    words: np.ndarray  # leaning by slot
    runs: list[np.ndarray]  # for each of RUNS
    network: Network
    offset: float = 0.0

    def inputs(self, words: Words, at: np.ndarray) -> np.ndarray:
        found = [self.words[_slots(_WORD(words)[at])]]
        for size, table in zip(RUNS, self.runs, strict=True):
            runs, first = character_runs(words, at, size)
            lean = table[runs]
            found += [np.maximum.reduceat(lean, first), np.add.reduceat(lean, first) / np.diff(np.r_[first, len(lean)])]
        return np.stack(found, 1)

    def windows(self, words: Words, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
        """Inputs of all windows of a slice (word, window, input), and the
        document of each. The last window of a text ends with it."""
        count = np.diff(words.first)
        number = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STEP)), 0)
        row = np.repeat(np.arange(words.rows), number)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        start = np.minimum(nth * STEP, np.maximum(count[row] - WINDOW, 0)) + words.first[row]
        place = start + np.arange(WINDOW)[:, None]
        each = np.zeros((len(words.start) + 1, INPUTS), np.float32)
        each[:-1] = cache.get(_WORD(words), lambda at: self.inputs(words, at))
        return each[np.where(place < words.first[row + 1], place, len(words.start))], row

    def scores(self, words: Words, cache: WordCache) -> np.ndarray:
        """Highest window logit of each document; an empty one has none."""
        x, row = self.windows(words, cache)
        worst = np.full(words.rows, -20.0)
        for a in range(0, len(row), 2048):
            np.maximum.at(worst, row[a:a + 2048], self.network.logits(x[:, a:a + 2048]))
        return worst - self.offset


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 12, batch: int = 256, rate: float = 0.02) -> Model:
    """Learn from texts and whether each is toxic. Two thirds give the inputs;
    the network learns on the others, whose words they don't know."""
    if not len(toxic):  # nothing to tell toxic texts by
        return Model(np.zeros(1 << SLOTS, np.float32), [np.zeros(1 << SLOTS, np.float32)] * len(RUNS), Network.fresh(), np.inf)
    parts, draw = list(words_of(texts, "symbols")), np.random.default_rng(0)
    for_inputs = np.arange(len(toxic)) % 3 > 0
    counts = np.zeros((1 + len(RUNS), 2, 1 << SLOTS), np.int64)
    for words in parts:  # a slice at a time; it holds whole texts, so counts add up
        row, labels = words.row, toxic[words.first_row:words.first_row + words.rows]
        use = np.flatnonzero(for_inputs[row + words.first_row])
        counts[0] += texts_with(_slots(_WORD(words)[use]), row[use], labels)
        for k, size in enumerate(RUNS, 1):
            slots, first = character_runs(words, use, size)
            counts[k] += texts_with(slots, np.repeat(row[use], np.diff(np.r_[first, len(slots)])), labels)
    by_word, *by_run = (leaning(count, toxic[for_inputs]) for count in counts)
    model = Model(by_word, by_run, Network.fresh())

    cache, xs, ys = WordCache(INPUTS), [], []
    for words in parts:
        x, row = model.windows(words, cache)
        use = ~for_inputs[row + words.first_row]
        xs.append(x[:, use])
        ys.append(toxic[row + words.first_row][use])
    x, y = np.concatenate(xs, 1), np.concatenate(ys).astype(np.float32)
    bad, good = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.network.weights.items()}
    for step in range(1, rounds * 20 + 1 if len(bad) and len(good) else 1):
        chosen = np.r_[draw.choice(bad, batch // 2), draw.choice(good, batch // 2)]
        for k, grad in model.network.gradients(x[:, chosen], y[chosen]).items():
            first, second = moments[k]
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            model.network.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    # Of a text's many windows the worst counts, so the middle lies higher than
    # 0. It is put where errors cost least; a clean text lost costs double.
    scores = np.concatenate([model.scores(words, cache) for words in parts])[~for_inputs]
    truth = toxic[~for_inputs]
    order = np.argsort(scores)
    wrong = np.r_[0, np.cumsum(truth[order])] + 2 * np.r_[np.cumsum(~truth[order][::-1])[::-1], 0]
    best = np.flatnonzero(wrong == wrong.min())
    low, high = best[0], best[-1]
    edges = np.r_[scores[order][0] - 2, scores[order], scores[order][-1] + 2] if len(scores) else np.zeros(2)
    model.offset = float(edges[low] + edges[high + 1]) / 2
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Fit on up to ``per_label`` toxic and as many other texts of ``docs``
    (doc_id, text), drawn by id from ``labels`` (doc_id, toxic), and up to
    ``sample_bytes`` of text of either kind; a text of over an eighth of that
    isn't drawn.

    Ids are drawn from ids and lengths alone; only the chosen texts leave the
    scan, and one task learns from them. Without labelled texts every score is
    next to 0.
    """
    lengths = docs.where("length(text) > 0").groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    known = lengths.where(F.col("bytes") <= sample_bytes // 8).join(labels.select("doc_id", "toxic").distinct(), "doc_id")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    some = [known.where(F.col("toxic") == toxic).orderBy(*order).limit(per_label) for toxic in (0, 1)]
    so_far = F.sum("bytes").over(Window.partitionBy("toxic").orderBy(*order))
    drawn = some[0].union(some[1]).withColumn("so_far", so_far).where(F.col("so_far") <= sample_bytes).select("doc_id", "toxic")
    sample = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(drawn), "doc_id").where("length(text) > 0")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            texts = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
            model = fit(texts["text"], texts["toxic"].to_numpy().astype(bool))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    learned = sample.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(learned.model) if learned else fit(pa.array([], pa.string()), np.zeros(0, bool))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, 0 to 1, toxic from 0.5.

    Words count whatever their case. A text shorter than a window is one
    window; a null or empty text scores next to 0. Rows that share an id, or
    have none, are each scored by their own text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(INPUTS)
        for batch in batches:
            for words in words_of(batch["text"], "symbols", 1 << 20):
                score = _sigmoid(np.clip(shared.value.scores(words, cache), -30, 30))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first_row, words.rows), pa.array(score)], ["doc_id", "score"])

    return texts_of(docs, id_col, text_col).withColumn("text", F.lower("text")).mapInArrow(run, "doc_id long, score double")
