"""A text-quality classifier that learns from rules of thumb instead of labels.

Several overlapping rules each call a text good, bad or neither.
Expectation-maximisation estimates how often each rule is right, from how the
rules agree, and so gives every sampled text a probability of being good.
Those probabilities train a linear scorer over hashed word shapes, which then
scores every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SHAPES = 1024
REMEMBERED_WORDS = 300_000
KEPT_FROM = 0.4

_LOWER, _UPPER, _DIGIT = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")

#: Long runs without a blank are taken in parts that a shape of six signs describes whole.
LONGEST_WORD = 100
_PART = re.compile(r"(?:[^\W\d_A-ZÀ-ÖØ-Þ]{1,16}|[A-ZÀ-ÖØ-Þ]{1,16}|\d{1,16}|.){1,6}")

#: Parts of the words that rules look at: signs inside or after a word, all capitals, no letter or digit, end of a sentence.
TRAITS = ("signs", "capitals", "wordless", "ends")


def words_of(text: str) -> list[str]:
    """The text's words; of a run of over ``LONGEST_WORD`` characters, as in texts without blanks, every part is one."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in (_PART.findall(word) if len(word) > LONGEST_WORD else [word])]


def word_traits(word: str) -> tuple[int, int]:
    """A hashed shape of the word (runs of letters and digits shortened to one), and its traits as bits."""
    shape = _DIGIT.sub("9", _UPPER.sub("A", _LOWER.sub("a", word)))
    letters = sum(c.isalpha() for c in word)
    signs = bool(re.search(r"[^\w\s.,;:'’()\-]{2}", word))
    traits = signs | (letters > 1 and word.isupper()) << 1 | (not any(c.isalnum() for c in word)) << 2 | (word[-1] in ".!?。！？") << 3
    return crc32(shape[:6].encode("utf-8", "replace")) % SHAPES, int(traits)


_words: dict[str, int] = {}


def measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the text's word shapes, and what the rules look at: words, share of each trait, repeats, variety."""
    words = words_of(text)
    if not words:
        return np.zeros(SHAPES), np.zeros(7)
    if len(_words) > REMEMBERED_WORDS:
        _words.clear()
    for word in set(words).difference(_words):
        shape, traits = word_traits(word)
        _words[word] = shape * 16 + traits
    codes = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    shapes = np.bincount(codes >> 4, minlength=SHAPES) / len(words)
    traits = [float((codes >> b & 1).mean()) for b in range(4)]
    repeats = sum(map(eq, words, words[1:])) / len(words)
    few = [len(set(words[at : at + 200])) / len(words[at : at + 200]) for at in range(0, len(words), 200)]
    return shapes, np.array([len(words), *traits, repeats, sum(few) / len(few)])


def rule_votes(m: np.ndarray) -> list[int]:
    """Each rule's call on a text: 1 good, -1 bad, 0 neither."""
    n, signs, capitals, wordless, ends, repeats, variety = m
    vote = lambda bad, good: -1 if bad else int(bool(good))
    return [
        vote(signs > 0.3, signs < 0.05),
        vote(capitals > 0.5 and n >= 5, capitals < 0.1),
        vote(wordless > 0.2, wordless < 0.03),
        vote(repeats > 0.2, repeats < 0.05),
        vote(variety < 0.25 and n >= 30, variety > 0.4),
        vote(n >= 60 and not 0.005 < ends < 0.6, 0.01 < ends < 0.4),
        vote(signs + wordless + repeats > 0.35, signs + wordless + repeats < 0.08),
    ]


def label_probabilities(votes: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each row of votes, and each rule's chance of a vote (-1, 0, 1) given bad and good."""
    good = np.clip(0.5 + votes.mean(1) * 0.5 - 0.45 * (votes == -1).any(1), 0.02, 0.98)
    chances = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        prior = np.clip(good.mean(), 0.02, 0.98)
        for k, weight in enumerate((1 - good, good)):
            for v in (-1, 0, 1):
                chances[k, :, v + 1] = (weight @ (votes == v) + 0.5) / (weight.sum() + 1.5)
        rules = np.arange(votes.shape[1])
        bad_log, good_log = (np.log(chances[k][rules, votes + 1]).sum(1) for k in (0, 1))
        good = 1 / (1 + np.exp(np.clip(bad_log - good_log + np.log((1 - prior) / prior), -40, 40)))
    return good, chances


@dataclass
class QualityModel:
    weights: np.ndarray
    chances: np.ndarray  # of each rule's votes, given bad and good text


def _inputs(shapes: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Root shares of shapes, with repetition and sameness as two more."""
    return np.concatenate([np.sqrt(shapes), [1.0, np.sqrt(m[5]), max(0.0, 0.5 - m[6]) * 2 if m[0] >= 30 else 0.0]])


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 4000, seed: int = 5) -> QualityModel:
    """Learns from about ``sample_rows`` texts drawn over the whole table; no labels are needed."""
    texts = docs.select(F.col(text_col).alias("text")).filter(F.col("text").rlike(r"\S"))

    @arrow_udf("struct<shapes:binary,measures:array<double>>")
    def measured(batch: pa.Array) -> pa.Array:
        both = [measures(t.as_py()) for t in batch]
        return pa.array([{"shapes": s.astype("<f4").tobytes(), "measures": m.tolist()} for s, m in both], pa.struct([("shapes", pa.binary()), ("measures", pa.list_(pa.float64()))]))

    share = min(1.0, sample_rows / max(1, texts.count()))
    rows = texts.sample(fraction=share, seed=seed).select(measured("text").alias("m")).select("m.*").collect()
    if not rows:
        return QualityModel(np.zeros(SHAPES + 3), np.zeros((2, 7, 3)))
    m = np.array([r["measures"] for r in rows])
    good, chances = label_probabilities(np.array([rule_votes(x) for x in m]))
    x = np.stack([_inputs(np.frombuffer(r["shapes"], "<f4"), row) for r, row in zip(rows, m)])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    balance = np.where(good > 0.5, 1.0, min(4.0, (good > 0.5).sum() / max(1, (good <= 0.5).sum())))
    for _ in range(600):
        p = 1 / (1 + np.exp(-x @ weights))
        speed = 0.9 * speed - 2.0 * (x.T @ (balance * (p - good)) / len(x) + 1e-4 * weights)
        weights = weights + speed
    return QualityModel(weights, chances)


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a whole text is good; null, and texts without a word, get 0."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = []
            for text in texts:
                shapes, m = measures(text.as_py() or "")
                scores.append(1 / (1 + np.exp(-np.clip(_inputs(shapes, m) @ model.weights, -40, 40))) if m[0] else 0.0)
            yield pa.array(scores, pa.float64())

    return score(text)
