"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed three-byte runs of its lower-case letters,
scaled to length 1.  Each language has several centroids, found by clustering
a bounded sample of labelled texts.  The language of the centroid with the
largest cosine is taken; a text further from it than nearly all training texts
of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.sampling import bounded_sample

DIMENSIONS = 4096
CHUNK = 1 << 20

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def _hashed_runs(b: np.ndarray) -> np.ndarray:
    code = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(20)


_BLANKS = _hashed_runs(np.full(3, 32, np.uint32))[0]


def run_counts(text: str) -> np.ndarray:
    """How often each hashed run of three bytes comes in the text, digits and signs taken as blanks."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(data) - 2, CHUNK):
        counts += np.bincount(_hashed_runs(_LETTERS[data[at : at + CHUNK + 2]]), minlength=DIMENSIONS)
    counts[_BLANKS] = 0
    return counts


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # cosine below which a centroid rejects a text

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts).astype(np.float32) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centroids of length 1 of k clusters by cosine; fewer for few texts."""
    rng = np.random.default_rng(seed)
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(12):
        nearest = (x @ centers.T).argmax(1)
        sums = np.stack([x[nearest == j].sum(0) if (nearest == j).any() else centers[j] for j in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, centroids: int = 4, rejected: float = 0.002) -> LanguageModel:
    """Learns from about ``per_language`` texts of each language; rows without text or label are left out.

    ``rejected`` is the share of training texts that their own centroids may reject.
    """

    @arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(run_counts(t.as_py()), 65535).astype("<u2").tobytes() for t in texts], pa.binary())

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna().filter(has_letter(F.col("text")))
    sample = bounded_sample(rows, "lang", per_language).select("lang", features("text").alias("counts")).collect()
    if not sample:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(r["counts"], "<u2") for r in sample])
    langs = np.array([r["lang"] for r in sample])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), idf, np.zeros(0))
    x, parts, least = model.vectors(counts), [], []
    for n, lang in enumerate(sorted(set(langs))):
        own = x[langs == lang]
        centers = _clusters(own, centroids, n)
        model.languages += [lang] * len(centers)
        parts.append(centers)
        least += [float(np.quantile((own @ centers.T).max(1), rejected))] * len(centers)
    model.centroids, model.least = np.concatenate(parts), np.array(least)
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """struct<lang_pred, score, rejected> of a whole text.

    ``score`` is the cosine to the nearest centroid.  Texts that are null or
    without a letter, and all texts of a model that learned nothing, are
    ``und`` with score 0 and rejected.
    """
    fields = [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]

    @arrow_udf("struct<lang_pred:string,score:double,rejected:boolean>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, cosine = np.zeros(len(texts), int), np.zeros(len(texts))
            for at in range(0, len(texts), 256):
                counts = np.stack([run_counts(t.as_py() or "") for t in texts[at : at + 256]])
                near = model.vectors(counts) @ model.centroids.T
                best[at : at + 256], cosine[at : at + 256] = near.argmax(1), near.max(1)
            values = [np.array(model.languages, object)[best], np.clip(cosine, 0, 1).astype(float), cosine < model.least[best]]
            yield pa.StructArray.from_arrays([pa.array(v, t) for v, (_, t) in zip(values, fields)], [n for n, _ in fields])

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(has_letter(text), nearest(text)).otherwise(unknown) if model.languages else unknown
