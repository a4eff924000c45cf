"""Documents that contain passages of a benchmark, also with single words replaced.

Seeds are hashes of five words in one of three patterns, at every word of both
texts.  Take a run of words that scores 1 for each match and -2 for each replaced
word, and that has no common seed.  Then five matches never stand together, a
replaced word after four is followed by another, and one after three by at most one
match.  So no stretch of the run gains anything before its last few words, and the
run scores less than five: every better one has a seed.  Around each common
seed the two texts are compared word by word.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.stored import ROW, broadcast_if_small, numbered, stored

#: The words that each seed hashes, counted from its start.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 2, 4, 5))
SHORTEST = 5


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(words_: Column) -> Column:
    """The hashes of all masks at every word, one start after the other; null where a mask goes past the end."""
    size = F.size(words_)
    starts = F.when(size >= SHORTEST, F.sequence(F.lit(0), size - SHORTEST)).otherwise(F.array().cast("array<int>"))
    seed = lambda n, mask, start: F.when(start + mask[-1] < size, F.xxhash64(F.lit(n), *(F.get(words_, start + k) for k in mask)))
    return F.flatten(F.transform(starts, lambda start: F.array(*(seed(n, mask, start) for n, mask in enumerate(MASKS)))))


def _placed(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, first word, and seed."""
    found = rows.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).select("id", F.posexplode(seeds(F.col("words"))))
    return found.select("id", F.floor(F.col("pos") / len(MASKS)).cast("int").alias("start"), F.col("col").alias("seed")).filter("seed IS NOT NULL")


def common_run(matches: Column, penalty: int) -> Column:
    """The best score of a run of words: 1 for each that matches, ``-penalty`` for each that doesn't."""
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(state: Column, match: Column) -> Column:
        run = F.greatest(F.lit(0), state["run"] + F.when(match, 1).otherwise(-penalty))
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(matches, zero, add, lambda state: state["best"])


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, least: int = 8, penalty: int = 2, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, overlap) for every document and benchmark item with a common passage.

    ``overlap`` is the number of equal words in the best common run minus
    ``penalty`` for each replaced one, and at least ``least``.  None is missed
    with a ``least`` of five or more and a ``penalty`` of two or more.  Null texts
    and rows without an id match nothing; repeated rows count once.
    """
    items = benchmark.filter(F.col(item_col).isNotNull())
    tests = stored(_placed(items, item_col, text_col), "benchmark-seeds")
    hashes = stored(tests.select("seed").distinct(), "benchmark-hashes")
    hits = _placed(docs.filter(F.col(id_col).isNotNull()), id_col, text_col).join(broadcast_if_small(hashes), "seed")
    hits = stored(hits, "benchmark-hits")

    # A common passage has the same shift at all its seeds.
    tests = tests.select(F.col("id").alias("item"), F.col("start").alias("item_start"), "seed")
    shifts = hits.join(tests, "seed").select("id", "item", (F.col("start") - F.col("item_start")).alias("shift")).distinct()
    sizes = items.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("item_words"))
    longest = sizes.groupBy("item").agg(F.max(F.size("item_words")).alias("size"))
    places = shifts.join(longest, "item").groupBy("id").agg(F.collect_list(F.struct("item", "shift", "size")).alias("places"))
    places = stored(places, "benchmark-places")

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(broadcast_if_small(places, rows=F.size("places")), "id")
    texts = texts.select("id", "places", words(F.col("text")).alias("words"))

    def passage(place: Column) -> Column:
        start = F.greatest(F.lit(0), place["shift"])
        skipped = start - place["shift"]
        return F.struct(place["item"].alias("item"), skipped.alias("skipped"), F.slice("words", start + 1, F.greatest(F.lit(0), place["size"] - skipped)).alias("passage"))

    passages = texts.select("id", F.inline(F.transform("places", passage))).join(sizes, "item")
    matches = F.transform("passage", lambda word, k: F.coalesce(word == F.get("item_words", k + F.col("skipped")), F.lit(False)))
    scored = passages.select("id", "item", common_run(matches, penalty).alias("overlap")).filter(F.col("overlap") >= least)
    return scored.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(F.max("overlap").alias("overlap"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that share a passage with the benchmark; other rows with the same id, or none, stay."""
    rows = numbered(docs, "rows-to-decontaminate")
    leaks = stored(benchmark_overlaps(rows, benchmark, id_col=ROW).select(ROW).distinct(), "leaks")
    return rows.join(broadcast_if_small(leaks), ROW, "left_anti").select(docs.columns)
