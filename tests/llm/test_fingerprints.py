"""Fingerprints of made-up texts: equality, likeness and places of edits."""

import random

from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import changed_paragraphs, fingerprint, likeness, paragraphs, root


def prose(rng, sentences):
    return " ".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(3, 12))) + rng.choice([".", "!\n", "?"]) for _ in range(sentences))


def test_equal_roots_mean_equal_texts(spark):
    rng = random.Random(7)
    base = prose(rng, 40)
    texts = [None, "", " ", "\n", "\n\n", "é" * 41, "é" * 82, "a. b", "a.b", "a\n", "a", base, base, base + " ", base[1:], base.replace(".", "!", 1)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("p"), F.array_join(paragraphs(F.col("text")), "").alias("joined"))
    assert all(r.joined == (r.text or "") for r in prints.collect())
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    for r in pairs.select("a.text", F.col("b.text").alias("other"), (root(F.col("a.p")) == root(F.col("b.p"))).alias("same"), likeness(F.col("a.p"), F.col("b.p")).alias("near")).collect():
        assert r.same == ((r.text or "") == (r.other or "")) == (r.near == 1.0)
        assert 0 <= r.near <= 1


def test_likeness_follows_the_share_kept_and_edits_are_found(spark):
    rng = random.Random(8)
    rows = []
    for n in range(30):
        sentences = [prose(rng, 1) for _ in range(60)]
        edited = list(sentences)
        edited[n] = "An edit of one sentence."
        rows.append((n, "".join(sentences), "".join(edited), "".join(sentences[:30]) + prose(rng, 30), prose(rng, 60)))
    docs = spark.createDataFrame(rows, "id long, text string, edited string, half string, other string")
    prints = docs.select("id", *(fingerprint(F.col(c)).alias(c) for c in docs.columns[1:]))
    for r in prints.select(*(likeness(F.col("text"), F.col(c)).alias(c) for c in ("edited", "half", "other"))).collect():
        assert r.edited > 0.95 and 0.35 < r.half < 0.65 and r.other < 0.02
    new, old = prints.select("id", F.col("edited").alias("fingerprint")), prints.select("id", F.col("text").alias("fingerprint"))
    changes = changed_paragraphs(new, old, "id").collect()
    assert sorted(r.id for r in changes) == list(range(30))
    assert changed_paragraphs(old, old, "id").isEmpty()


def test_an_empty_table_has_no_fingerprints(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).collect() == []


def test_a_long_text_takes_one_pass(spark):
    text = "word " * 400_000 + "é. " * 100_000
    docs = spark.createDataFrame([(text,), (text[:-1],)], "text string").select(fingerprint(F.col("text")).alias("p"))
    assert docs.select(root(F.col("p"))).distinct().count() == 2
