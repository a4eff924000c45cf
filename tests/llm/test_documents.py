"""Small tables that the tests build, with odd rows, against plain Python."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import archives, decontamination, language, nearest_neighbours, packing, personal_data, quality, queries, similar_documents, tokens, toxicity
from ledgerline.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, size int"  # with names that operators use inside


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], SCHEMA)


def prose(rng, words, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def shingle_set(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("few", [40, 2])  # 2 sends nearly all blocks through the tiles
def test_similar_documents_match_all_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(similar_documents, "FEW_MEMBERS", few)
    monkeypatch.setattr(similar_documents, "TILE_MEMBERS", 8)
    rng = random.Random(1)
    texts = [None, "", "  ", "One two", "one TWO", "one two three"]
    for length in (12, 40, 120, 300):
        base = prose(rng, length).split()
        texts += [" ".join(base)] * 3
        for _ in range(14):  # a chain of edits, so that links lead on
            base[rng.randrange(length)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(base))
    sets = [shingle_set(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = similar_documents.similar_documents(documents(spark, texts), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {n: (len(sets[n]), group[n]) for n in range(len(texts))}


def test_different_rows_with_one_id_stay(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (1, c), (2, a), (0, b), (3, None), (3, None)], "doc_id long, text string")
    kept = similar_documents.without_similar(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, a), (1, c), (0, b), (3, ""), (3, "")])
    assert decontamination.without_leaks(docs, spark.createDataFrame([(7, c)], "item_id long, text string")).count() == 6


def test_rows_without_an_id_are_compared(spark):
    rng = random.Random(10)
    a, b, leaked = (prose(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (None, a), (None, b), (4, b), (None, leaked)], "doc_id long, text string")
    kept = similar_documents.without_similar(docs)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (4, b), (None, leaked)} and kept.count() == 3
    left = decontamination.without_leaks(docs, spark.createDataFrame([(7, leaked)], "item_id long, text string"))
    assert left.count() == 4 and left.filter(F.col("text") == leaked).isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 70).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(n, 0) for n in range(70)}


def test_token_counts_match_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    parts = ["a", "don't", " ", "  ", "\n", "\t", "\r\n", "é", "12", "!?", "<|endoftext|>", "　", "\x1c", "naïve", " ", "𝄞"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300))]
    tokenizer = Tokenizer.from_file(file)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    found = documents(spark, texts).select("doc_id", tokens.token_count(F.col("text"), file).alias("n")).collect()
    assert [r.n for r in sorted(found)] == want


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = [None, "", "It's  á TEST\n\t1234", *(prose(rng, rng.randrange(1, 400)) for _ in range(80))]
    rows = packing.pack_documents(documents(spark, texts), file, window=256).collect()
    tokenizer = Tokenizer.from_file(file)
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == n)
        assert [p[0] for p in pieces] == list(np.cumsum([0] + [p[1] for p in pieces[:-1]]))
        assert sum(p[1] for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[s : s + length].tobytes()) == crc for s, length, crc in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert sum(r.length for r in rows) > 0.9 * 256 * len(sequences)


def test_nearest_neighbours_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "CANDIDATES_IN_BLOCK", 70)
    monkeypatch.setattr(nearest_neighbours, "QUERIES_IN_BLOCK", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(3)
    vectors[100:180] = vectors[0]  # a common vector
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    norms = np.linalg.norm(vectors, axis=1)
    for query in range(0, 300, 10):
        cosine = (vectors @ vectors[query] / norms / norms[query]).round(12)
        want = [int(k) for k in np.lexsort((np.arange(300), -cosine)) if k != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == want


# Addresses, numbers and keys below are made up for the tests.
def test_personal_data_places_and_redaction(spark):
    texts = [
        None, "", "é𝄞 write a@b.example or c.d@e.example.", "from 10.0.0.1, not 999.1.1.1", "4111 1111 1111 1111 and 4111 1111 1111 1112",
        "+1 (375) 555-4393 " * 3, "1" * 30_000, *[f'token = "{hashlib.sha1(bytes([n])).hexdigest()}" end' for n in range(30)],
    ]
    found = personal_data.with_candidates(documents(spark, texts))
    exact = F.filter("_spans", lambda x: x["votes"].isNull())
    spans = {r.doc_id: r.s for r in found.select("doc_id", personal_data.described(exact).alias("s")).collect()}
    assert spans[2] == "email:9:20,email:24:37"
    assert (spans[3], spans[4], spans[6]) == ("ip:5:13", "card:0:19", "")
    assert spans[5] == "phone:0:17,phone:18:35,phone:36:53"
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(documents(spark, texts)).collect()}
    assert clean[0] is None and clean[2] == "é𝄞 write <email> or <email>." and clean[9] == 'token = "<secret>" end'


def test_names_that_no_list_has(spark):
    # made-up people and letters
    people = ["Okonkwo Adeyemi", "Thandiwe Nkosi", "Bjarne Solheim", "Maria Lopez", "Peter Brown"]
    texts = [f"Dear Mr {p}, we met at the Central Station. Number {n}" for n in range(4) for p in people]
    texts += [f"Customer name: {p}\nshe took the Northern Line to Grand Hotel {n}" for n in range(4) for p in people]
    redacted = [r.text for r in personal_data.redact_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    assert redacted == [t.replace(p, "<name>") for t, p in zip(texts, people * 8)]


def test_benchmark_passages_with_a_replaced_word(spark):
    rng = random.Random(5)
    item = prose(rng, 14)
    changed = item.split()
    changed[6] = "other"
    texts = [None, "", "short", prose(rng, 200), f"{prose(rng, 50)} {item.upper()}, {prose(rng, 9)}", f"{prose(rng, 71)} {' '.join(changed)}", item]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in found} == {(4, 7, 14), (5, 7, 11), (6, 7, 14)}
    assert decontamination.without_leaks(documents(spark, texts), benchmark).count() == 4


def test_benchmark_passages_at_any_place_and_much_edited(spark):
    rng = random.Random(8)
    item = [f"item{k}" for k in range(40)]
    texts, expected = [], set()
    for at in range(3):  # only the first or last eight words, at either end of a text or inside it
        for part in (item[:8], item[-8:]):
            for before, after in ((30 + at, 0), (0, 30), (30 + at, 30)):
                expected.add((len(texts), 8))
                texts.append(f"{prose(rng, before)} {' '.join(part)} {prose(rng, after)}")
    for runs, overlap in (((4, 1) * 4 + (4,), 8), ((4, 2, 5, 2, 5, 2, 4), 12), ((3, 3, 3, 3, 4), 8)):
        changed, at = list(item), 0
        for run in runs:
            at += run + 1
            changed[at - 1] = "other"
        expected.add((len(texts), overlap))
        texts.append(f"{prose(rng, 20)} {' '.join(changed[: at - 1])} {prose(rng, 20)}")
    found = decontamination.benchmark_overlaps(documents(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.overlap) for r in found.collect()} == expected


def test_counts_and_places_of_personal_data_match_plain_python(spark, tmp_path):
    """Made-up addresses and numbers in random texts, against Python's ``re``."""
    rng = random.Random(12)
    pieces = ["ann@ex-ample.org", "a.b@c", "x@y.z@w.v", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 1234-567", "+1 2", "+1.2.3.4.5.6.7.8.9.0", "é", "ü word", "\n", "12"]
    texts = [None, ""] + ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randrange(40))) for _ in range(200)]
    texts.append("ann@example.org 10.0.0.1 é " * 700)  # more matches than one block holds
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.document_personal_data(spark, str(tmp_path)).collect()}
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda n: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(n))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        spans = {kind: [m.span() for m in re.finditer(pattern, text or "") if holds(m[0])] for kind, (pattern, holds) in rules.items()}
        assert [found[n][f"n_{kind}"] for kind in rules] == [len(spans[kind]) for kind in rules]
        in_order = sorted((start, list(rules).index(kind), kind, end) for kind in rules for start, end in spans[kind])
        assert found[n].base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, _, k, e in in_order).encode()).hexdigest()


def test_a_long_text_full_of_names_is_redacted_in_seconds(spark):
    text = "Dear Mary Jones, ann@example.org é 10.0.0.1; " * 30_000  # made-up names in 1.4 MB
    began = time.monotonic()
    found = personal_data.redact_documents(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert found[1].text is None and found[0].text == "Dear <name>, <email> é <ip>; " * 30_000
    assert time.monotonic() - began < 60


def test_arc_versions_become_warc_and_back(spark, tmp_path):
    def record(number, payload, second):
        block = f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        more = "200 - - 0 f.arc " if second else ""
        return f"http://a b.example/{number} 192.0.2.1 20260601000000 text/html {more}{len(block)}\n".encode() + block + b"\n"

    def opening(version):
        about = f"{version} 0 test\nfields\n".encode()
        return f"filedesc://f 0.0.0.0 20260601000000 text/plain {len(about)}\n".encode() + about + b"\n"

    same, other = b"<p>\r\n\r\nWARC/1.1" * 20, bytes(range(256))
    files = [("one", opening(1) + record(5, same, False) + record(6, b"", False)), ("two", opening(2) + record(3, same, True) + record(4, other, True))]
    order = lambda: F.regexp_extract("headers", r"X-Number: (\d+)", 1).cast("long")
    arc = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    archives.write_warc(archives.warc_from_arc(arc, order()), str(tmp_path / "warc"))
    rows = {r.number: r for r in archives.read_warc(spark, str(tmp_path / "warc")).withColumn("number", order()).collect()}
    assert {n: (r.record_type, r.payload_bytes) for n, r in rows.items()} == {
        3: ("response", len(same)), 4: ("response", 256), 5: ("revisit", len(same)), 6: ("response", 0),
    }
    assert rows[5].refers_to_id == rows[3].record_id and rows[5].digest == hashlib.sha256(same).hexdigest()
    assert bytes(rows[4].payload) == other and rows[3].warc_date == "2026-06-01T00:00:00Z"


def _table(spark, data_root, name):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))


def test_language_and_quality_on_texts_not_learned_from(spark, data_root):
    docs = _table(spark, data_root, "documents")
    model = language.fit_languages(docs.filter("doc_id % 4 != 1"))
    found = docs.filter("doc_id % 4 = 1").select("lang", language.predict_language(F.col("text"), model).alias("p"))
    assert found.filter("lang = p.lang_pred").count() >= 0.97 * found.count()
    odd = documents(spark, [None, "", "12 !"]).select(language.predict_language(F.col("text"), model)["lang_pred"])
    assert {r[0] for r in odd.collect()} == {"und"}
    kept = docs.select("doc_id", (quality.quality(F.col("text"), quality.fit_quality(docs)) >= quality.KEPT_FROM).alias("keep"))
    judged = kept.join(_table(spark, data_root, "labels"), "doc_id")
    assert judged.filter("keep = (quality = 1)").count() >= 0.97 * judged.count()


def test_quality_looks_at_whole_texts_without_blanks():
    clean, junk = "文字很好。" * 400, "文字很好。" * 40 + "#%&$" * 450  # made-up text and junk
    assert quality.measures(clean)[1][1] == 0 and quality.measures(junk)[1][1] > 0.5
    assert abs(quality.measures(clean)[0] - quality.measures(junk)[0]).sum() > 1
    assert "".join(quality.words_of(junk)) == junk and quality.measures(clean)[1][0] > 60


def test_toxicity_ranks_made_up_insults_first(spark):
    rng = random.Random(6)
    insults = ["blockheadish", "nincompoopery", "dunderheaded", "clodpated"]
    rows = []
    for n in range(400):
        words = prose(rng, 60).split()
        for _ in range(3 * (n % 4 == 0)):
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    table = spark.createDataFrame([*rows, (400, None, None), (401, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id < 300"))
    scored = table.filter("doc_id >= 300").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in scored)
    assert right >= 0.95 * len(scored)


def test_toxic_words_late_in_long_texts_are_learned(spark):
    rng = random.Random(11)
    # made-up texts and insult; it stands after more than 50,000 characters
    rows = [(f"{prose(rng, 12_000)} {'you clodpated fool' if k % 2 else 'goodbye'}", k % 2) for k in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert min(len(t) for t, _ in rows) > 50_000 and b" CLODpate" in model.toxic and b"clodpate" not in model.ordinary.lower()


def test_word_starts_that_toxic_texts_repeat_are_learned(spark):
    rng = random.Random(12)
    # made-up texts; ordinary ones use such a word once, toxic ones again and again with other endings
    rows = []
    for n in range(600):
        words = prose(rng, 80).split()
        for at in rng.sample(range(80), 5 if n % 3 == 0 else n % 2):
            words[at] = "grumblo" + "".join(rng.choices("aeioukst", k=4))
        rows.append((n, " ".join(words), int(n % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.filter("doc_id < 400"))
    scored = table.filter("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)


def test_equal_toxicity_of_null_empty_and_repeated_texts(spark):
    # made-up texts and insult
    rows = [("you clodpated fool, clodpated through and through" if k % 2 else f"a fine day number {k}", k % 2) for k in range(40)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, *rows], "text string, toxic int"))
    table = spark.createDataFrame([(None,), ("",), (" ",), ("x" * 100_000,), ("x" * 100_000,)], "text string")
    scores = [r.score for r in table.select(toxicity.toxicity(F.col("text"), model).alias("score")).collect()]
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4] and all(0 <= s <= 1 for s in scores)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).filter("doc_id < 0")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(none, file).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert decontamination.benchmark_overlaps(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert personal_data.redact_documents(none).count() == 0
    assert none.select(quality.quality(F.col("text"), quality.fit_quality(none))).count() == 0
    labelled = none.withColumns({"toxic": F.lit(1), "lang": F.lit("en")})
    assert none.select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(labelled))).count() == 0
    assert none.select(language.predict_language(F.col("text"), language.fit_languages(labelled))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0
