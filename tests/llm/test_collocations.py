"""Phrases against plain counting, on texts that the tests draw."""

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations as module
from ledgerline.llm.collocations import collocations


def plain(rows, least, percent, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        held = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                held.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, held in counts.items():
        ranked = []
        for phrase, a in held.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(w) > len(phrase) and n >= least and 100 * n >= percent * a and phrase in (w[:-1], w[1:]) for w, n in held.items()):
                continue
            cuts = [(10**6 * a * a // (held[phrase[:k]] * held[phrase[k:]]), k, held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), a, left, right, totals[lang], score))
        out += [(lang, n, r[2].decode(), *r[3:]) for n, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_phrases_match_plain_counting(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    words = ["The", "of", "é", "É", "new", "york", "a.b", "x y", "z ", "City"]
    rows = [(None, "new york city " * 12), ("en", None), ("en", ""), ("en", " \t . ,"), ("de", "kurz"), (None, "The, the")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r", ","]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    for least, percent, top in ((10, 50, 2000), (3, 90, 7)):
        found = collocations(docs, least, percent, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain(rows, least, percent, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
