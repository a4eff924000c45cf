"""Fingerprints of texts as Merkle trees, with DataFrame functions only.

A text is cut into paragraphs: at line ends, after sentences, and where a
sentence is long.  Each paragraph has a SHA-256 digest.  A section ends after
a paragraph whose digest ends in 0 or 1, about one in eight, so an edit moves
no other section's bounds.  A section's digest is that of its paragraphs'
digests, the root that of the sections' digests.  Equal texts, and in practice
only those, have equal roots; where roots differ, the sections and paragraphs
that differ show where the texts do.

A fingerprint is written as ``root:section;section;...``, a section as the
first digits of its paragraphs' digests, joined with commas.  Null texts count
as empty; the empty text has a root and no paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 40  # code points of a paragraph before its closing signs
PARAGRAPH = rf"[^.!?\n]{{1,{LONGEST}}}+[.!?\n]*+|[.!?\n]++"
DIGITS = 8  # of a paragraph's digest in the fingerprint


def paragraphs(text: Column) -> Column:
    """The text's paragraphs in order; joined, they give the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The text's Merkle tree as a string."""
    digests = F.array_join(F.transform(paragraphs(text), lambda p: F.sha2(p, 256)), ",")
    sections = F.split(digests, "(?<=[01]),", -1)
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ","), 256)
    short = F.regexp_replace(F.array_join(sections, ";"), rf"([0-9a-f]{{{DIGITS}}})[0-9a-f]{{{64 - DIGITS}}}", "$1")
    return F.concat_ws(":", root, short)


def root(print_: Column) -> Column:
    return F.substring_index(print_, ":", 1)


def _leaves(print_: Column) -> Column:
    return F.array_remove(F.split(F.substring_index(print_, ":", -1), "[,;]", -1), "")


def likeness(a: Column, b: Column) -> Column:
    """From 0 (no paragraph in common) to 1 (equal texts): paragraphs in both, doubled, by those of either."""
    ours, theirs = F.array_distinct(_leaves(a)), F.array_distinct(_leaves(b))
    sizes = F.size(ours) + F.size(theirs)
    shared = 2.0 * F.size(F.array_intersect(ours, theirs)) / F.greatest(sizes, F.lit(1))
    # Texts that only order or repeat the same paragraphs differently are not equal.
    return F.when(root(a) == root(b), 1.0).otherwise(F.least(shared, F.lit(0.999)))


def changed_paragraphs(new: DataFrame, old: DataFrame, key: str, print_col: str = "fingerprint") -> DataFrame:
    """``key, section, paragraph, digest`` of the paragraphs that are in ``new`` and not in ``old``, counted from 0.

    Both hold ``key``, once a row, and fingerprints.  Only texts whose roots
    differ are looked into, and of those only the sections that the old tree
    lacks.  A paragraph that only moved is no change.
    """
    roots = root(F.col(print_col)) != root(F.col("_old"))
    edited = new.select(key, print_col).join(old.select(key, F.col(print_col).alias("_old")), key).filter(roots)
    tree = lambda column: F.split(F.substring_index(F.col(column), ":", -1), ";", -1)
    sections = edited.select(key, F.posexplode(tree(print_col)).alias("section", "_leaves"))
    sections = sections.join(edited.select(key, F.explode(tree("_old")).alias("_leaves")), [key, "_leaves"], "left_anti")
    found = sections.select(key, "section", F.posexplode(F.split("_leaves", ",", -1)).alias("paragraph", "digest"))
    known = edited.select(key, F.explode(_leaves(F.col("_old"))).alias("digest"))
    return found.filter("digest != ''").join(known, [key, "digest"], "left_anti").select(key, "section", "paragraph", "digest")
