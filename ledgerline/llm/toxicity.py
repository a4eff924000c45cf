"""Toxicity scores from how well a text compresses with two zstandard dictionaries.

The toxic dictionary begins with passages of toxic texts, the ordinary one with
the same passages without their telling words: those that toxic texts use, or
use again and again, and others do not.  Ordinary text fills both.  So a window
compresses alike with both unless it has such words, and chance likenesses to
either kind of text cancel out.  How many windows of a text get shorter, and by
how much, is turned into a probability by a logistic curve that is fitted on
documents the dictionaries were not built from.

A null or empty text is scored like one in which no window gets shorter.
Repeated training rows count once.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.sampling import bounded_sample
from ledgerline.llm.stored import stored

PER_CLASS = 1200  # texts of either label to learn from
WINDOW_WORDS = 6
ORDINARY_BYTES = 60_000
WINDOWS_PER_TEXT = 40  # that an ordinary text may add to the dictionary
LONGEST_WORD = 200  # a longer one is compressed in parts
SHORTER = (1, 2, 4)  # bytes saved from which a window counts
MEASURES = 2 + 2 * len(SHORTER)
OFTEN = (1, 2, 3)  # uses in one text from which a word start counts
AROUND_WORDS = ".,;:!?\"'()"


def runs(text: str) -> Iterator[list[str]]:
    """The whole text in runs of lower-case words."""
    words = text.lower().split()
    for at in range(0, len(words), WINDOW_WORDS):
        yield words[at : at + WINDOW_WORDS]


def marked(words: list[str]) -> bytes:
    """A run as it is compressed: capitals tell word beginnings from the same letters further on."""
    return f" {' '.join([w[:4].upper() + w[4:] for w in words])} ".encode("utf-8", "replace")


def windows(text: str) -> Iterator[bytes]:
    """The whole text in windows to compress; very long words are cut."""
    for words in runs(text):
        window = marked(words)
        if len(window) <= 2 * WINDOW_WORDS * LONGEST_WORD:
            yield window
        else:
            for part in range(0, len(window), LONGEST_WORD):
                yield window[part : part + LONGEST_WORD]


def starts_of(word: str) -> list[str]:
    """Beginnings of four to eight letters and the whole word, each with the blank before it, shortest first."""
    word = word.strip(AROUND_WORDS)[:40].encode("utf-8", "replace").decode()
    return [f" {word[:n]}" for n in range(4, min(8, len(word)) + 1)] + [f" {word} "] * (len(word) >= 4)


def telling_starts(texts: DataFrame, toxic: int, ordinary: int, least: int = 10, rarer: float = 0.03) -> set[str]:
    """Word starts that tell toxic texts from the ordinary ones.

    At least ``least`` toxic texts use such a start once, twice or three times,
    and at most ``rarer`` times as large a share of the ordinary ones does.
    """

    @arrow_udf("array<struct<start:string,uses:int>>")
    def used(batch: pa.Array) -> pa.Array:
        uses = (Counter(s for w in t.as_py().lower().split() for s in starts_of(w)) for t in batch)
        return pa.array([[{"start": s, "uses": n} for s, n in u.items()] for u in uses], pa.list_(pa.struct([("start", pa.string()), ("uses", pa.int32())])))

    least = max(2, min(least, toxic // 20))
    counts = [F.count_if((F.col("toxic") == label) & (F.col("use.uses") >= n)).alias(f"{name}{n}") for n in OFTEN for label, name in ((1, "there"), (0, "elsewhere"))]
    counted = texts.select("toxic", F.explode(used("text")).alias("use")).groupBy("use.start").agg(*counts)
    tells = [
        F.when((F.col(f"there{n}") >= least) & (F.col(f"elsewhere{n}") * toxic <= F.col(f"there{n}") * rarer * ordinary), F.col(f"there{n}"))
        for n in OFTEN
    ]
    found = {r["start"]: r["there"] for r in counted.select("start", F.greatest(*tells).alias("there")).dropna().collect()}
    longer = Counter()  # a start whose nearly every use is one longer start says nothing more
    for start in found:
        for n in range(5, len(start)):
            longer[start[:n]] = max(longer[start[:n]], found[start])
    telling = set()
    for start in sorted(found, key=len):  # and a longer one says nothing more than a telling shorter one
        if longer[start] < 0.9 * found[start] and not any(start[:n] in telling for n in range(5, len(start))):
            telling.add(start)
    return telling


def plain_words(words: list[str], telling: set[str]) -> list[str]:
    return [w for w in words if telling.isdisjoint(starts_of(w))]


def toxic_passages(texts: DataFrame, telling: set[str]) -> list[tuple[bytes, bytes]]:
    """For every telling start the window of a toxic text with most telling words, and that window without them."""

    @arrow_udf("array<struct<start:string,words:int,passage:binary,plain:binary>>")
    def found(batch: pa.Array) -> pa.Array:
        kind = pa.struct([("start", pa.string()), ("words", pa.int32()), ("passage", pa.binary()), ("plain", pa.binary())])
        best = []
        for text in batch:
            by_start = {}
            for words in runs(text.as_py()):
                plain = plain_words(words, telling)
                for start in telling.intersection(s for w in words for s in starts_of(w)) if len(plain) < len(words) else ():
                    if start not in by_start or by_start[start]["words"] < len(words) - len(plain):
                        by_start[start] = {"start": start, "words": len(words) - len(plain), "passage": marked(words), "plain": marked(plain)}
            best.append(list(by_start.values()))
        return pa.array(best, pa.list_(kind))

    each = texts.filter("toxic = 1").select(F.explode(found("text")).alias("p")).groupBy("p.start").agg(F.max(F.struct("p.words", "p.passage", "p.plain")).alias("p"))
    return [(bytes(r["passage"]), bytes(r["plain"])) for r in each.select("p.passage", "p.plain").distinct().orderBy("passage").collect()]


def some_windows(text: str, telling: set[str], most: int = WINDOWS_PER_TEXT) -> list[bytes]:
    """Up to ``most`` windows from all over a text, without telling words."""
    found = list(runs(text))
    return [marked(plain_words(words, telling)) for words in random.Random(len(text)).sample(found, min(most, len(found)))]


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for words in (self.ordinary, self.toxic):
            settings = zstandard.ZstdCompressionParameters.from_level(
                8, source_size=200, dict_size=max(len(words), 1), write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
            )
            # a dictionary of under 8 bytes is none
            words = zstandard.ZstdCompressionDict(words.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words))
        return made


def _measures(text: str, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> list[float]:
    saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows(text)] or [0])
    counts = [int((saved >= least).sum()) for least in SHORTER]
    return [1.0, min(saved.max(), 10) / 5, *(np.log1p(c) for c in counts), *(np.sqrt(c / len(saved)) for c in counts)]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.05 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def fit_toxicity(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", per_class: int = PER_CLASS, class_counts: dict[int, int] | None = None, seed: int = 3) -> ToxicityModel:
    """Learns from about ``per_class`` whole texts of either label, which Spark tasks measure.

    Two thirds build the dictionaries, a third fits the score.  Without rows
    of both labels, every text gets the score 0.  ``class_counts`` tells how many
    texts have each label where ``labelled`` is itself a sample.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic")).dropna()
    share = class_counts or {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    held = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(3)) == 0
    sample = stored(bounded_sample(rows, "toxic", per_class).distinct().withColumn("held", held), "toxicity-sample")
    counts = {(r["held"], r["toxic"]): r["count"] for r in sample.groupBy("held", "toxic").count().collect()}
    if {label for _, label in counts} != {0, 1}:
        return ToxicityModel(b"", b"", np.array([-30.0] + [0.0] * (MEASURES - 1)))
    learned = sample.filter(~F.col("held"))

    telling = telling_starts(learned, counts.get((False, 1), 0), counts.get((False, 0), 0))

    @arrow_udf("array<binary>")
    def drawn(batch: pa.Array) -> pa.Array:
        return pa.array([some_windows(t.as_py(), telling) for t in batch], pa.list_(pa.binary()))

    ordinary = sorted(bytes(r["run"]) for r in learned.filter("toxic = 0").select(F.explode(drawn("text")).alias("run")).collect())
    random.Random(seed).shuffle(ordinary)
    base = b"".join(ordinary)[:ORDINARY_BYTES]
    passages = toxic_passages(learned, telling)
    toxic, plain = (b"".join(p[n] for p in passages) for n in (0, 1))
    model = ToxicityModel(plain.ljust(len(toxic)) + base, toxic + base, np.zeros(MEASURES))

    @arrow_udf("array<double>")
    def measured(batch: pa.Array) -> pa.Array:
        both = model.compressors()
        return pa.array([list(map(float, _measures(t.as_py(), *both))) for t in batch], pa.list_(pa.float64()))

    fitted = sample.filter("held") if {(True, 0), (True, 1)} <= counts.keys() else sample
    found = fitted.select("toxic", measured("text").alias("x")).collect()
    x, y = np.array([r["x"] for r in found]), np.array([r["toxic"] for r in found])
    seen = Counter(y.tolist())
    model.weights = _logistic(x, y, np.array([share[k] / seen[k] for k in y.tolist()]) * len(y) / sum(share.values()))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null counts as an empty text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = model.compressors()
        for texts in batches:
            x = np.array([_measures(t.as_py() or "", *both) for t in texts]).reshape(len(texts), -1)
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))) if len(x) else [], pa.float64())

    return score(text)
