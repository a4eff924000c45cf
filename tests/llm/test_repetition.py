"""Runs against a search of every period, on words that the tests draw."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.repetition import longest_run, repetition, runs_of


def every_run(words, shortest):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start : start + length]
            shorter = any(run[d:] == run[:-d] for d in range(1, period))
            if length >= max(shortest, 2 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def drawn(rng):
    size, period = rng.randrange(70), rng.randrange(1, 9)
    words = [rng.randrange(1, rng.choice([2, 3, 4, 9])) for _ in range(size)]
    return [words[k % period] if rng.random() < 0.97 else words[k] for k in range(size)] if rng.random() < 0.6 else words


def test_runs_match_a_search_of_every_period():
    rng = random.Random(4)
    for _ in range(400):
        words = drawn(rng)
        for shortest in (2, 12):
            assert [tuple(r) for r in runs_of(np.array(words, int), shortest).tolist()] == every_run(words, shortest)


def test_texts_lose_all_but_the_first_period(spark):
    rng = random.Random(5)
    # Made-up texts: blanks of every kind, words that only other white space splits, repeats of one word.
    texts = [None, "", " \t\n", "one", "a b " * 20, "x\x0by\x0cx\ry\n" * 6, "long " * 30_000]
    texts += [" ".join(f"w{w}" for w in drawn(rng)) for _ in range(150)]
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(None, texts[-1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = docs.select("text", repetition(docs.text).alias("found")).select("text", "found.*")
    found = found.withColumn("longest", longest_run(F.col("runs"))).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = every_run(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (tuple(row.longest) if runs else row.longest) == (min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None)


def test_an_empty_table_has_no_runs(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(repetition(docs.text)).collect() == []
