"""Packing of tokenized documents into training sequences of a fixed length.

A document longer than the window gives full windows, which are sequences of
their own, and a rest.  The rests are packed together: their lengths are
counted in bins, all combinations of up to three bins that fill a window are
enumerated, non-negative least squares finds how often to use each, and what
rounding leaves over is packed greedily.  The plan depends only on the bin
counts, whose number is fixed; Spark deals the pieces out to it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from ledgerline.llm.tokens import segment_memory, text_slices
from ledgerline.session import new_run_folder

PIECES = "struct<doc_tokens:bigint,pieces:array<struct<start:bigint,length:bigint,ids_crc32:bigint>>>"
BINS = 256
ROWS_PER_SALT = 1_000_000


# ASCII signs but the apostrophe, which may begin an ending such as 's, after a letter and up to a blank.
_SIGNS_AFTER_LETTER = re.compile(r"(?<=[^\W\d_\u0130])([!-&(-/:-@\[-`{-~]+)(?=\s|$)")


def words_apart(text: str) -> list[str]:
    """The text's words, with the signs after a word apart, so that few words differ.

    The tokenizer drops blanks, lower-cases and ends a word before such
    signs, so the ids stay the same.  A text that may hold a special token is
    only cut at blanks, and one with a letter whose small form depends on its
    place, or has a mark of its own, keeps its capitals.
    """
    if "<|" not in text:
        text = _SIGNS_AFTER_LETTER.sub(r" \1", text if "\u03a3" in text or "\u0130" in text else text.lower())
    return text.replace("\n", " ").split(" ")


def token_pieces(text: Column, tokenizer_file: str, window: int, end_id: int) -> Column:
    """The windows of a text's token ids and their checksums, for tokenizers that drop white space."""

    @arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = segment_memory(tokenizer_file, "ids", lambda encoded: np.array(encoded.ids, "<u4").tobytes())
        end = np.array([end_id], "<u4").tobytes()
        kind = pa.struct(
            [("doc_tokens", pa.int64()), ("pieces", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "ids_crc32")])))]
        )
        for batch in batches:
            rows = []
            for texts in text_slices(x.as_py() for x in batch):
                parts = [words_apart(t) for t in texts]
                ids_of = memory.learn(parts).__getitem__
                for words in parts:
                    ids = b"".join(map(ids_of, words)) + end
                    pieces = [
                        {"start": at // 4, "length": len(piece) // 4, "ids_crc32": zlib.crc32(piece)}
                        for at in range(0, len(ids), 4 * window)
                        for piece in [ids[at : at + 4 * window]]
                    ]
                    rows.append({"doc_tokens": len(ids) // 4, "pieces": pieces})
            yield pa.array(rows, kind)

    return cut(text)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """x >= 0 that nearly minimises |ax - b|, by accelerated projected gradients."""
    scale = np.linalg.eigvalsh(a @ a.T)[-1]
    x = y = np.zeros(a.shape[1])
    step = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - a.T @ (a @ y - b) / scale)
        following = (1 + np.sqrt(1 + 4 * step * step)) / 2
        y = new + (step - 1) / following * (new - x)
        x, step = new, following
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of bins and how many sequences use each; together they hold every counted piece once.

    ``histogram[k]`` counts the pieces that need k + 1 of as many parts of a
    window as the histogram has entries.
    """
    size, left = len(histogram), histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    if not left.any():
        return plan
    present = np.flatnonzero(left) + 1
    there = np.zeros(size + 1, bool)
    there[present] = True
    combinations = [(int(size),)] * bool(there[size])
    combinations += [(int(i), size - int(i)) for i in present if 2 * i <= size and there[size - i]]
    combinations += [
        (int(i), int(j), size - int(i) - int(j)) for i in present for j in present if i <= j <= size - i - j and there[size - i - j]
    ]
    if combinations:
        use = np.zeros((size, len(combinations)), np.float32)
        for k, combination in enumerate(combinations):
            for length in combination:
                use[length - 1, k] += 1
        repeats = nonnegative_least_squares(use, left.astype(np.float32))
        for k in np.argsort(-repeats):
            lengths, needs = np.unique(combinations[k], return_counts=True)
            times = int(min(np.floor(repeats[k] + 1e-3), (left[lengths - 1] // needs).min()))
            if times > 0:
                left[lengths - 1] -= times * needs
                plan.append((tuple(combinations[k]), times))
    while left.any():  # each turn uses up a bin
        room, combination, spare = size, [], left.copy()
        while (fits := np.flatnonzero(spare[:room])).size:
            length = int(fits[-1]) + 1
            count = min(int(spare[length - 1]), room // length)
            combination += [length] * count
            spare[length - 1] -= count
            room -= count * length
        lengths, needs = np.unique(combination, return_counts=True)
        times = int((left[lengths - 1] // needs).min())
        left[lengths - 1] -= times * needs
        plan.append((tuple(combination), times))
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each bin: the first piece numbers of its runs, and what to add to a number to get its sequence."""
    taken, runs, sequence = [0] * (size + 1), [([], []) for _ in range(size + 1)], 0
    for combination, times in plan:
        for length in combination:
            runs[length][0].append(taken[length])
            runs[length][1].append(sequence - taken[length])
            taken[length] += times
        sequence += times
    return [(np.array(a, np.int64), np.array(b, np.int64)) for a, b in runs]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``window`` tokens.

    Every document ends in ``end_id``; null and empty texts hold only that.
    Rows are taken one by one, so repeated rows are packed as often as they
    come.  Returns the id, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    cut = docs.select(F.col(id_col).alias("doc_id"), token_pieces(F.col(text_col), tokenizer_file, window, end_id).alias("cut"))
    cut.select("doc_id", "cut.doc_tokens", F.inline("cut.pieces")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    full, rests = pieces.filter(F.col("length") == window), pieces.filter(F.col("length") < window)

    bins = min(BINS, window)
    rests = rests.withColumn("bin", F.ceil(F.col("length") * bins / window).cast("int"))
    histogram, total = np.zeros(bins, np.int64), 0
    for row in rests.groupBy("bin").count().collect():  # at most one row a bin
        histogram[row["bin"] - 1] = row["count"]
        total += row["count"]
    places = slots(packing_plan(histogram), bins)

    # Pieces of a bin are numbered in salted groups, each of which starts where the one before ends.
    salts = 16 + total // ROWS_PER_SALT
    rests = rests.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)))
    before = Window.partitionBy("bin").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = rests.groupBy("bin", "salt").count().select("bin", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("bin", "salt").orderBy("doc_id", "start", "ids_crc32")
    numbered = rests.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["bin", "salt"])

    @arrow_udf("long")
    def sequence_of(bin_: pa.Array, number: pa.Array) -> pa.Array:
        bin_, number = bin_.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        out = np.zeros(len(bin_), np.int64)
        for b in np.unique(bin_):
            at = bin_ == b
            firsts, shift = places[b]
            # runs of no pieces share a start with the next run, which is the one to take
            out[at] = number[at] + shift[np.searchsorted(firsts, number[at], "right") - 1]
        return pa.array(out)

    earlier = Window.partitionBy("sequence_id").orderBy("bin", "doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    packed = numbered.withColumn("sequence_id", 2 * sequence_of("bin", F.col("first") + F.col("nth")))
    packed = packed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    alone = full.withColumn("sequence_id", 2 * F.monotonically_increasing_id() + 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.select(columns).union(alone.select(columns)).withColumnRenamed("doc_id", id_col)
