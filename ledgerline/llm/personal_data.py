"""Personal data and secrets in texts, found with DataFrame functions only.

Four kinds have exact rules: e-mail and IP addresses, payment cards and phone
numbers.  For secrets, national numbers and names no rule is right alone.
There, three labellers vote on every candidate: one on its form (for names, a list
of first names), one on words nearby, one on what stands right before it.  Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeller is; the
probabilities it gives train a linear classifier, which decides about each
candidate.

Places are counted in code points, the end is exclusive.  Null texts count as
empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and the checks of what stands before a match change no match, but keep long runs linear.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Common first names in English, German, French and Spanish.
FIRST_NAMES = """
Alexander Andrew Anna Anthony Antonio Barbara Carlos Carmen Catherine Charles Christine Christopher Daniel David Elena
Elizabeth Emily Francisco Friedrich Hans Heinrich Isabel James Javier Jennifer Jessica John Jonathan Joseph Juan Julia
Karen Karl Katharina Klaus Laura Linda Lucia Manuel Margaret Maria Marie Martin Mary Matthew Michael Miguel Monika
Nathalie Nicolas Patricia Patrick Paul Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sophie Stefan Stephen
Susan Thomas Ursula William Wolfgang
""".split()

TITLES = r"mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|se[nñ]or|se[nñ]ora|dear"
_LISTED = rf"(?:{'|'.join(FIRST_NAMES)})"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    # Two or three capitalised words: from a listed first name on if there is one, and without a title before them.
    "name": rf"(?<!\p{{L}})(?:{_LISTED}(?:\x20{_CAPITALISED}){{1,2}}+|(?!(?i:{TITLES})\b){_CAPITALISED}(?:\x20(?!{_LISTED}\x20){_CAPITALISED}){{1,2}}+)",
}
KINDS = [*EXACT, *CANDIDATES]

# For each kind: forms that are typical, words nearby that name it, and what stands right before it.
SIGNS = {
    "secret": (
        r"^(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9-]{20,}|[0-9a-f]{16,}|[0-9A-F]{16,})$",
        r"(?i)passw|pwd|token|secret|key|bearer|auth|credential",
        r"[=:]\s*[\"']?$",
    ),
    "national_id": (r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"(?i)ssn|social|security|tax|insurance", r"(?i)(?:[:#]|\bno\.?|number|is)\s*$"),
    "name": (rf"^{_LISTED}\x20", rf"(?i)\b(?:{TITLES}|name|nom|nombre|sincerely|regards)\b", rf"(?i)(?:name|contact|from|by|sincerely|regards|[:,]|\b(?:{TITLES})\.?)\s*$"),
}
CONTEXT = 24
BLOCK = 256  # matches of one text gone through at once
FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _gaps(text: Column, pattern: str, matches: Column) -> Column:
    """Every match with the length and the end of what lies between it and the one before."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    return F.zip_with(
        between, matches, lambda gap, value: F.struct(F.length(gap).alias("skipped"), F.right(gap, F.lit(CONTEXT)).alias("before"), value.alias("value"))
    )


def _in_blocks(items: Column, of_block: Callable[[Column], Column]) -> Column:
    """``of_block`` of every ``BLOCK`` items; folds over blocks keep the time in proportion to a long text's matches."""
    numbers = F.sequence(F.lit(0), ((F.size(items) - 1) / BLOCK).cast("int"))
    return F.when(F.size(items) > 0, F.transform(numbers, lambda n: of_block(F.slice(items, n * BLOCK + 1, F.lit(BLOCK)))))


def _placed(gaps: Column) -> Column:
    """Start, end, text and preceding characters of every match, by blocks that count from their own beginning."""

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["skipped"]
        end = start + F.length(pair["value"])
        item = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(item)).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))
    return _in_blocks(gaps, lambda block: F.aggregate(block, nothing, add))


def _joined(blocks: Column) -> Column:
    """The matches of all blocks, with places in the whole text."""

    def add(state: Column, block: Column) -> Column:
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    starts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), add)["starts"]
    moved = lambda x, by: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["value"].alias("value"), x["before"].alias("before"))
    return F.coalesce(F.flatten(F.zip_with(blocks, starts, lambda block, by: F.transform(block["found"], lambda x: moved(x, by)))), F.array().cast(FOUND))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str) -> Callable[[Column], Column]:
    """What a match of an exact kind must also fulfil."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"),
        "card": lambda x: F.length(_digits(x["value"])).between(14, 19) & F.call_function("luhn_check", _digits(x["value"])),
        "phone": lambda x: F.length(_digits(x["value"])).between(10, 15),
    }[kind]


def _votes(kind: str, x: Column) -> Column:
    """The labellers' calls (1 yes, -1 no, 0 neither), then the classifier's other inputs, as one short string."""
    form, words, before = SIGNS[kind]
    share = F.length(_digits(x["value"])) / F.length(x["value"])
    vote = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
    return F.concat(
        vote(x["value"].rlike(form), F.lit(kind == "name") | (share == 0) & F.lit(kind == "secret")),
        vote(x["before"].rlike(words), F.lit(kind != "name") & ~x["before"].rlike(r"\p{L}")),
        vote(x["before"].rlike(before), x["before"].rlike(r"\p{L}\x20$")),
        F.least(F.lit(3), F.floor(F.length(x["value"]) / 12)).cast("string"),
        F.least(F.lit(3), F.floor(share * 4)).cast("string"),
        F.lit(str(KINDS.index(kind))),
    )


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a new column ``_spans``: array<struct<start, kind, end, votes>>, by start and kind.

    ``votes`` is null for spans of the exact kinds, which need no decision.
    """
    patterns = EXACT | CANDIDATES
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.withColumns({f"_m_{kind}": _matches(text, pattern) for kind, pattern in patterns.items()})
    docs = docs.withColumns({f"_m_{kind}": _gaps(text, pattern, F.col(f"_m_{kind}")) for kind, pattern in patterns.items()})
    for step in (_placed, _joined):
        docs = docs.withColumns({f"_m_{kind}": step(F.col(f"_m_{kind}")) for kind in patterns})

    def spans(kind: str) -> Column:
        kept = F.filter(f"_m_{kind}", _holds(kind) if kind in EXACT else lambda x: x["value"].rlike("[0-9]") if kind == "secret" else F.lit(True))
        votes = (lambda x: F.lit(None).cast("string")) if kind in EXACT else lambda x: _votes(kind, x)
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"), votes(x).alias("votes")))

    docs = docs.withColumn("_spans", F.array_sort(F.concat(*map(spans, KINDS))))
    return docs.drop(*(f"_m_{kind}" for kind in KINDS))


@dataclass
class SpanModel:
    reliability: dict[str, float]  # of each labeller, for names and for the other kinds: how often a call it makes is right
    accepted: list[str]  # vote strings whose span is personal data


def fit_spans(candidates: DataFrame, rounds: int = 50) -> SpanModel:
    """Estimates reliabilities and trains the classifiers from the vote counts of all candidates.

    The counts are a small table of fixed size, whatever the number of texts.
    Names have a classifier of their own, as most capitalised words are none.
    """
    # Outer, as Spark would else test the list for elements first and so derive it several times.
    votes = candidates.select(F.explode_outer("_spans.votes").alias("votes")).filter(F.col("votes").isNotNull())
    table = sorted((r["votes"], r["count"]) for r in votes.groupBy("votes").count().collect())
    name = str(KINDS.index("name"))
    models = [_fit_votes([row for row in table if (row[0][-1] == name) == names], "name " * names, rounds) for names in (False, True)]
    return SpanModel(models[0].reliability | models[1].reliability, models[0].accepted + models[1].accepted)


def _fit_votes(table: list[tuple[str, int]], label: str, rounds: int) -> SpanModel:
    if not table:
        return SpanModel({}, [])
    count = np.array([n for _, n in table], float)
    calls = np.array([["-0+".index(c) for c in v[:3]] for v, _ in table])
    yes = np.clip(0.5 + 0.22 * (calls - 1).sum(1), 0.02, 0.98)
    for _ in range(rounds):
        prior = np.clip((count * yes).sum() / count.sum(), 0.05, 0.95)
        logs = []
        for belief, usual in ((1 - yes, (0.5, 0.3, 0.2)), (yes, (0.15, 0.25, 0.6))):
            # a weak prior keeps a labeller that never errs, or never speaks, from deciding alone
            chance = [[((count * belief)[calls[:, k] == v].sum() + 20 * usual[v]) / ((count * belief).sum() + 20) for v in range(3)] for k in range(3)]
            logs.append(sum(np.log(np.array(chance[k]))[calls[:, k]] for k in range(3)))
        yes = 1 / (1 + np.exp(np.clip(logs[0] - logs[1] + math.log((1 - prior) / prior), -40, 40)))
    right = [((calls[:, k] == 2) * yes + (calls[:, k] == 0) * (1 - yes)) @ count / max(1.0, (calls[:, k] != 1) @ count) for k in range(3)]

    inputs = sorted({(place, c) for v, _ in table for place, c in enumerate(v)})
    x = np.array([[1.0] + [float(v[place] == c) for place, c in inputs] for v, _ in table])
    weight, w = count / count.sum(), np.zeros(len(inputs) + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope, curve = x.T @ (weight * (p - yes)) + 1e-3 * w, (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    accepted = [v for (v, _), score in zip(table, x @ w) if score > 0]
    return SpanModel(dict(zip((f"{label}form", f"{label}words", f"{label}before"), map(float, right))), accepted)


def decided(spans: Column, model: SpanModel) -> Column:
    """The spans that are personal data: all of the exact kinds and those the classifier accepts."""
    return F.filter(spans, lambda x: x["votes"].isNull() | (x["votes"].isin(model.accepted) if model.accepted else F.lit(False)))


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def _parts_to_redact(text: Column, spans: Column) -> Column:
    """Blocks of spans, each with the place that spans before it reach and the text from there to its last span."""

    def add(state: Column, block: Column) -> Column:
        item = F.struct(state["at"].alias("at"), block.alias("spans"))
        return F.struct(F.greatest(state["at"], F.array_max(F.transform(block, lambda x: x["end"]))).alias("at"), F.concat(state["blocks"], F.array(item)).alias("blocks"))

    span = "struct<start:int,kind:int,end:int,votes:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,spans:array<{span}>>>").alias("blocks"))
    blocks = F.aggregate(_in_blocks(spans, lambda block: block), start, add)["blocks"]
    until = lambda x: F.greatest(F.element_at(x["spans"], -1)["start"], x["at"])
    return F.transform(blocks, lambda x: F.struct(x["at"].alias("at"), x["spans"].alias("spans"), F.substring(text, x["at"] + 1, until(x) - x["at"]).alias("text")))


def _redacted(block: Column) -> Column:
    """The block's text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""

    def add(state: Column, x: Column) -> Column:
        kind = F.element_at(F.array(*(F.lit(f"<{k}>") for k in KINDS)), x["kind"] + 1)
        piece = F.concat(F.substring(block["text"], state["at"] - block["at"] + 1, x["start"] - state["at"]), kind)
        kept = F.when(x["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(piece)))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), kept.alias("parts"))

    start = F.struct(block["at"].alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(block["spans"], start, add, lambda state: F.array_join(state["parts"], ""))


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in their texts replaced; null texts stay null."""
    model = fit_spans(with_candidates(docs.select(text_col), text_col))
    found = with_candidates(docs, text_col).withColumn("_spans", decided(F.col("_spans"), model))
    found = found.withColumn("_blocks", _parts_to_redact(F.col(text_col), F.col("_spans")))
    rest = F.expr(f"substring(`{text_col}`, array_max(transform(_spans, x -> x.end)) + 1)")
    text = F.concat(F.array_join(F.transform("_blocks", _redacted), ""), rest)
    return found.withColumn(text_col, F.when(F.size("_spans") > 0, text).otherwise(F.col(text_col))).drop("_spans", "_blocks")
