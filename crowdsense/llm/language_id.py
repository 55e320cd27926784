"""Language identification by unigrams over word pieces, summed over every way
to cut a text into pieces.

Each language has a probability for each piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass over its bytes computes; it is
rescaled on the way, so words may be of any length, as in languages written
without spaces. A text's
is the product over its words. Piece probabilities are fitted by expectation
maximisation on labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdsense.llm.shared import texts_of
from crowdsense.llm.words import SEPARATORS, Rolling, WordCache, WordHash, Words, words_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SAMPLE_PER_LANGUAGE = 200  # labelled texts that a language is fitted on
BLOCK = 32  # places whose pieces are looked up at once
RESCALE = 8  # places after which chances are rescaled, well before they underflow
ROUNDS = 3
UNKNOWN = "und"

_WORD, _PIECE = WordHash(41), Rolling(42)
_BYTE = WordHash(43)._byte


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a vocabulary file, by default the one in the folder
    TOKENIZER_DIR names, and every single byte. Pieces with a character that
    no word holds are left out."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).strip(b" ") for line in f if line.strip()}
    between = bytes(np.flatnonzero(SEPARATORS["symbols"]).tolist())
    return sorted({p for p in pieces if p and p == p.translate(None, between)} | {bytes([b]) for b in range(256)})


def by_length(length: np.ndarray, most: int = 4096, most_bytes: int = 1 << 16) -> Iterator[np.ndarray]:
    """Positions of words of one length at a time, ``most`` at once, or fewer
    long ones."""
    order = np.argsort(length, kind="stable")
    cuts = np.flatnonzero(np.diff(length[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True):
        step = max(1, min(most, most_bytes // int(length[order[a]])))
        for start in range(a, b, step):
            yield order[start:min(b, start + step)]


@dataclass
class Model:
    languages: list[str]
    keys: np.ndarray  # sorted piece hashes
    chances: np.ndarray  # piece x language; a last row of zeros for what is no piece
    longest: int  # bytes of the longest piece

    def __post_init__(self) -> None:
        self._may_be = np.zeros(1 << 20, bool)
        self._may_be[self.keys >> np.uint64(44)] = True

    def pieces(self, sums: np.ndarray, start: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """For each place in words that are ``length`` bytes long (``sums``: of
        their text), the pieces that begin there, as (length - 1, word)."""
        for first in range(0, length, BLOCK):
            places = np.arange(first, min(length, first + BLOCK))
            sizes = np.minimum(length - places, self.longest)
            size = np.concatenate([np.arange(1, n + 1) for n in sizes])
            at = (start + np.repeat(places, sizes)[:, None]).ravel()
            hashes = _PIECE.between(sums, at, at + np.repeat(size, len(start)))
            found = np.full(len(hashes), len(self.keys), np.int32)
            maybe = np.flatnonzero(self._may_be[hashes >> np.uint64(44)])
            slot = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
            hit = self.keys[slot] == hashes[maybe]
            found[maybe[hit]] = slot[hit]
            yield from np.split(found.reshape(len(size), -1), np.cumsum(sizes)[:-1])

    def _steps(self, found: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Length - 1 and pieces, where any word has one of that length."""
        return ((n, piece) for n, piece in enumerate(found) if piece.min() < len(self.keys))

    def forward(self, pieces: Iterable[np.ndarray], words: int) -> Iterator[np.ndarray]:
        """Log chance of each word's first j bytes, by j, as (word, language)."""
        shape = (words, len(self.languages))
        scale, ahead = np.zeros(shape), [np.ones(shape)]
        yield scale
        for i, found in enumerate(pieces, 1):
            now = ahead.pop(0)
            ahead += [np.zeros(shape) for _ in range(len(found) - len(ahead))]
            for n, piece in self._steps(found):
                ahead[n] += now * self.chances[piece]
            chance = scale + np.log(ahead[0])
            yield chance
            if i % RESCALE == 0:
                scale, ahead = chance, [x / ahead[0] for x in ahead]

    def expected(self, pieces: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
        """Expected uses of every piece over all ways to cut the words."""
        forward = list(self.forward(pieces, len(weight)))
        scale, after = np.zeros(weight.shape), [np.ones(weight.shape)]  # chances of what follows
        which, used = [], []
        for i in range(len(pieces) - 1, -1, -1):
            share, now = weight * np.exp(forward[i] + scale - forward[-1]), np.zeros(weight.shape)
            for n, piece in self._steps(pieces[i]):
                step = self.chances[piece] * after[n]
                now += step
                which.append(piece)
                used.append(share * step)
            after = [now, *after[:self.longest - 1]]
            if i % RESCALE == 0:
                scale, after = scale + np.log(now), [x / now for x in after]
        which, used = np.concatenate(which), np.concatenate(used)
        return np.stack([np.bincount(which, u, len(self.chances)) for u in used.T], 1)

    def log_chances(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Log probability of the words at positions ``at``, by language."""
        total, sums = np.zeros((len(at), len(self.languages))), _PIECE.prefix(_BYTE[words.data])
        start, length = words.start[at], words.end[at] - words.start[at]
        for part in by_length(length):
            chances = self.forward(self.pieces(sums, start[part], int(length[part[0]])), len(part))
            total[part] = deque(chances, maxlen=1).pop()
        return total


def fit(texts: pa.Array, languages: list[str], pieces: list[bytes], rounds: int = ROUNDS) -> Model:
    """Fit piece probabilities on texts and the language of each."""
    names = sorted(set(languages))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    keys = np.sort(_PIECE.runs(_BYTE[data], np.r_[0, ends[:-1]], ends))
    model = Model(names, keys, np.full((len(keys) + 1, len(names)), 1 / len(keys)), max(map(len, pieces)))
    model.chances[-1] = 0
    label = np.searchsorted(names, languages)
    lattices = []
    for words in words_of(texts, "symbols", 1 << 20):
        _, one, back = np.unique(_WORD(words), return_index=True, return_inverse=True)
        weight = np.zeros((len(one), len(names)))
        np.add.at(weight, (back, label[words.first_row + words.row]), 1)
        length, sums = words.end[one] - words.start[one], _PIECE.prefix(_BYTE[words.data])
        for part in by_length(length):
            lattices.append((list(model.pieces(sums, words.start[one[part]], int(length[part[0]]))), weight[part]))
    for _ in range(rounds):
        uses = sum(model.expected(*lattice) for lattice in lattices)
        uses[:-1] += 0.02  # any piece may turn up in any language
        uses[-1] = 0
        model.chances = uses / uses.sum(0)
    return model


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, vocabulary: str | None = None) -> Model:
    """Fit on up to ``per_language`` texts of each language, drawn by id from
    ``labelled`` (doc_id, text, lang). Without any, the model knows no language."""
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and doc_id is not null and length(text) > 0")
    drawn = known.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_language)
    sample = known.join(F.broadcast(drawn.select("doc_id")), "doc_id").select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return Model([], np.zeros(0, np.uint64), np.zeros((1, 0)), 1)
    return fit(pa.compute.utf8_lower(sample["text"]), sample["lang"].to_pylist(), read_pieces(vocabulary))


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the share of that
    language in the text's probability over all languages.

    A null text, or one without a letter, is ``und`` with score 0. Languages
    are equally likely beforehand; ties go to the first by name. Rows that
    share an id, or have none, are each judged by their own text. If the model
    knows no language, every text is ``und``.
    """
    if not model.languages:
        return texts_of(docs, id_col, text_col).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        cache = WordCache(len(model.languages))
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
            for words in words_of(batch["text"], "symbols", 1 << 20):
                each = cache.get(_WORD(words), lambda at, words=words: model.log_chances(words, at))
                total = np.zeros((len(each) + 1, len(model.languages)))
                np.cumsum(each, axis=0, out=total[1:])
                text = total[words.first[1:]] - total[words.first[:-1]]
                share = np.exp(text - text.max(1, keepdims=True))
                score = share.max(1) / share.sum(1)
                known = has_letter[words.first_row:words.first_row + words.rows]
                best = np.where(known, text.argmax(1), len(model.languages))
                columns = [batch["doc_id"].slice(words.first_row, words.rows), pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = texts_of(docs, id_col, text_col)
    letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return texts.select("doc_id", F.lower("text").alias("text"), letter.alias("has_letter")).mapInArrow(run, "doc_id long, lang_pred string, score double")
