"""Phrases whose words belong together, ranked per language.

Counts are kept as streams of (language, phrase, count), one row per phrase,
and only phrases of the asked frequency stay, as their parts are at least as
frequent.  For the same reason longer phrases are counted only where all their
parts may be frequent, which a fixed number of bits tells: if two phrases share
a bit, one too many is counted, never one too few.  A phrase's parts and extensions get their counts by merging sorted
streams in step: cuts sorted by their first part meet the stream in prefix
order, then, sorted by their last part, in suffix order.  No table of phrases
is held in memory or sent to every task.

A-Z are lower-cased.  Texts are split into pieces at stops, commas, colons,
semicolons, marks and line ends, pieces into words at blanks and tabs.  A
phrase lies within a piece; its overlapping occurrences all count.  Null texts
are empty, a null language is ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.stored import stored

LONGEST = 3  # words
MARKS = 1 << 25  # bits that tell which shorter phrases are frequent, 4 MB
BLOCK_BYTES = 8_000_000  # of text whose phrases a task counts at once
_END = b"\xff"  # no UTF-8 text holds this byte
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)
COUNTS = "lang string, words int, phrase string, n bigint"
SCHEMA = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def _is_marked(marks: np.ndarray, lang: str, phrases: pa.Array) -> np.ndarray:
    start = crc32(lang.encode())
    places = np.fromiter((crc32(p, start) for p in phrases.to_pylist()), np.int64, len(phrases)) % MARKS
    return (marks[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) > 0


def _counted(lang: str, texts: list[bytes], length: int, marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Phrases of ``length`` words with their counts in these texts; the empty phrase has the number of words.

    ``marks`` has one entry for each smaller length; a phrase with an unmarked part is left out.
    """
    number = defaultdict(count().__next__)
    number[_END]  # the end of a piece is word 0
    marked = _END.join(texts).lower().translate(_BREAKS).replace(_END, b" " + _END + b" ")
    words = np.fromiter(map(number.__getitem__, marked.split()), np.int64)
    phrases = vocabulary = pa.array(list(number), pa.binary())
    kept, keys = words > 0, words
    if length == 1:
        yield pa.RecordBatch.from_pylist([{"lang": lang, "words": 0, "phrase": "", "n": int(kept.sum())}], SCHEMA)
    for size in range(1, length + 1):
        if size > 1:
            # A phrase is numbered by its first words' phrase and its last word, so that numbers stay small.
            kept = kept[:-1] & kept[1:]
            keys = keys[:-1] * len(vocabulary) + words[size - 1 :]
        distinct, place, counts = np.unique(keys[kept], return_inverse=True, return_counts=True)
        if not len(distinct):
            return
        if size == 1:
            phrases = vocabulary.take(pa.array(distinct))
        else:
            first, last = np.divmod(distinct, len(vocabulary))
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), vocabulary.take(pa.array(last)), b" ")
        keys = np.zeros(len(kept), np.int64)
        keys[kept] = place
        if size < length:
            kept[kept] = _is_marked(marks[size - 1], lang, phrases)[place]
    lengths = pa.array(np.full(len(distinct), length, np.int32))
    columns = [pa.repeat(pa.scalar(lang), len(distinct)), lengths, phrases.cast(pa.string()), pa.array(counts)]
    yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)


def phrase_counts(docs: DataFrame, length: int, marks: list[np.ndarray], lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, words, phrase, n) of phrases of ``length`` words, counted in parts: a phrase may have several rows.

    With ``length`` 1 the empty phrase of no words stands for all words of its language.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py()
                held[lang].append(data)
                size += len(data)
                if size >= BLOCK_BYTES:
                    for key in held:
                        yield from _counted(key, held[key], length, marks)
                    held.clear()
                    size = 0
        for key in held:
            yield from _counted(key, held[key], length, marks)

    rows = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    return rows.mapInArrow(count_blocks, COUNTS)


def marks_of(phrases: DataFrame) -> np.ndarray:
    """``MARKS`` bits, of which one is set for each phrase; the size is the same for every corpus."""
    place = F.crc32(F.concat("lang", "phrase").cast("binary")) % MARKS
    bits = phrases.select(F.floor(place / 64).alias("at"), F.expr("shiftleft(1L, cast(crc32(cast(concat(lang, phrase) as binary)) % 64 as int))").alias("bit"))
    table = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return marks.view(np.uint64)


def cuts(phrases: DataFrame) -> DataFrame:
    """A row for every way of cutting a phrase in two: ``k`` words in ``first``, the others in ``last``."""
    each = phrases.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    return each.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "last": F.expr("substring_index(phrase, ' ', k - words)")})


def collocations(docs: DataFrame, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words per language that occur ``least`` times or more.

    A cut after k words scores floor(1000000 * a * a / (l * r)) with the counts
    of the phrase (a) and its two parts; the lowest cut counts, the first one of
    equals.  A phrase is dropped if a longer one holds it and is at least
    ``absorbed_percent`` per cent as frequent.  ``n`` is the number of words in
    the language.  Ties are ranked by a, then by the phrase's bytes.
    """
    counted, marks = None, []
    for length in range(1, LONGEST + 1):
        # Tasks have added up their own phrases already, so rows go straight to where they are summed.
        parts = phrase_counts(docs, length, marks).repartition("lang", "phrase")
        summed = parts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a"))
        found = stored(summed.filter((F.col("a") >= least) | (F.col("words") == 0)), "phrase-counts")
        counted = found if counted is None else counted.union(found)
        if length < LONGEST:
            marks = [*marks, marks_of(found.filter("words > 0"))]
    totals = counted.filter("words = 0").select("lang", F.col("a").alias("n"))
    stream = counted.filter("words > 0")

    by_prefix = stream.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    by_suffix = stream.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r"))
    both = cuts(stream).join(by_prefix.hint("merge"), ["lang", "first"]).join(by_suffix.hint("merge"), ["lang", "last"])
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    lowest = both.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The phrases one word shorter at either end of a longer phrase, with its count.
    longer = cuts(stream.filter("words > 2")).filter("k = 1 or k = words - 1")
    inner = longer.select("lang", F.when(F.col("k") == 1, F.col("last")).otherwise(F.col("first")).alias("phrase"), F.col("a").alias("longer"))
    extensions = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(extensions.hint("merge"), ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))
    )
    flat = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = flat.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
