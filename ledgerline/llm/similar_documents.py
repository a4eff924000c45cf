"""Documents with nearly the same word shingles, joined by parity sketches.

Each distinct shingle of a document flips one bit of a very long sketch.  Two
sketches differ in at most as many bits as the sets differ in shingles, and
for similar sets that number has a bound.  The sketch is cut into more blocks
than that, so two similar documents have equal blocks; documents of a size
band are joined on the fullest of their blocks, just as many as needed to share
one for certain.  The candidates are then thinned by a short sketch of 512
bits, and the rest are compared exactly.

Equal sets are one class and are never paired.  Within a block shared by many
classes, all are first compared with one of them; only classes that are still
apart after that are compared with each other.  So no link between different
sets is lost, and large groups don't give all their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.components import components
from ledgerline.llm.stored import ROW, broadcast_if_small, numbered, stored

SKETCH_WORDS = 8  # of 64 bits
TEXT_CHUNK = 4_000_000
STAR_ROUNDS = 2
FEW_MEMBERS = 40  # of a block whose pairs are joined; larger blocks are compared in tiles
TILE_MEMBERS = 512

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C13  # odd; powers of it and of its inverse weigh the bytes of a word
_powers = {}


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 65_536)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words end at ASCII white space, and A-Z are the same as a-z."""
    data, at, found = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), 0, []
    while at < len(data):
        end = min(len(data), at + TEXT_CHUNK)
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        part = data[at:end]
        at = end
        edges = np.diff(np.concatenate(([True], _BLANK[part], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        up, down = _weights(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * up[: len(part)], dtype=np.uint64)))
        found.append(_mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of all distinct runs of ``size`` words; all words as one run if there are fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    joined = np.full(runs, len(words) if runs == 1 and len(words) < size else size, np.uint64)
    for k in range(min(size, len(words))):
        joined = _mix(joined * np.uint64(0xD6E8FEB86659FD93) + words[k : k + runs])
    return np.unique(joined)


def most_different(n: int, percent: int) -> int:
    """Shingles in which a set of n and another can differ at most if they are similar."""
    return n * (100 - percent) // percent


def size_bands(n: int, percent: int) -> list[int]:
    """The bands a set of n shingles is joined in: its own, and the one below if a similar set may lie there."""
    ratio = (100 / percent) ** 3
    band = int(math.log(n) / math.log(ratio) + 1e-9)
    lower = ratio**band * (1 + 1e-9)
    return [band, band - 1] if band and n * percent <= 100 * lower else [band]


def block_keys(sorted_shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar but different sets share at least one."""
    n = len(sorted_shingles)
    needed = most_different(n, percent) + 1
    if needed == 1:  # only an equal set is similar
        return np.zeros(0, np.int64)
    bits, keys = _mix(sorted_shingles), []
    parity = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))
    for band in size_bands(n, percent):
        most = most_different(math.ceil((100 / percent) ** (3 * (band + 1)) * 100 / percent), percent) + 1
        blocks = most + max(3, most // 4)
        edges = (np.arange(blocks + 1, dtype=np.float64) * (2.0**64 / blocks)).clip(0, 2.0**64 - 2048).astype(np.uint64)
        places = np.searchsorted(sorted_shingles, edges)
        places[-1] = n
        filled = np.diff(places)
        key = _mix((parity[places[1:]] ^ parity[places[:-1]]) + np.uint64(band * 1_000_003) + np.arange(blocks, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        # The order is the same for all documents: by filling, then by key.
        keys.append(key[np.lexsort((key, -filled))[:needed]])
    return np.concatenate(keys).view(np.int64)


def _outline(text: Column, size: int, percent: int) -> Column:
    """Number of shingles, digest of the set, short sketch and block keys of a whole text."""
    fields = [("n", pa.int64()), ("digest", pa.binary()), ("sketch", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]

    @arrow_udf("struct<n:long,digest:binary,sketch:array<long>,keys:array<long>>")
    def outline(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text.as_py(), size)
                flips = np.bincount((found & np.uint64(511)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), digest, np.packbits(flips.astype(np.uint8)).view(np.int64), block_keys(found, percent) if len(found) else []))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])

    return outline(text)


def _similar(size: int, percent: int) -> Column:
    """Whether the texts ``text_a`` and ``text_b`` are similar, by their exact shingle sets."""

    @arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, one = None, np.zeros(0, np.uint64)
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                a = a.as_py()
                if a != last:
                    last, one = a, shingles(a, size)
                other = shingles(b.as_py(), size)
                common = len(np.intersect1d(one, other, assume_unique=True))
                out.append(100 * common >= percent * (len(one) + len(other) - common))
            yield pa.array(out, pa.bool_())

    return similar("text_a", "text_b")


def _links_in_tiles(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join components, among the members of large blocks.

    The members (key, count, id, component, n, sketch, text) are dealt into
    chunks of bounded size, and each task compares two chunks.  Pairs whose
    sketches allow it are compared exactly, the most alike first, unless links
    found before already join them.  So a task returns fewer links than it has
    members, however many pairs are similar.
    """
    chunks = F.ceil(F.col("count") / TILE_MEMBERS).cast("int")
    dealt = members.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), chunks - 1)))
    dealt = dealt.withColumns({"low": F.least("chunk", "with"), "high": F.greatest("chunk", "with")})

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        ids, component, n, chunk = (table.column(c).to_numpy() for c in ("id", "component", "n", "chunk"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        joined: dict[int, int] = {}
        sets: dict[int, np.ndarray] = {}

        def root(x: int) -> int:
            while x in joined:
                x = joined[x]
            return x

        def shingles_of(k: int) -> np.ndarray:
            if k not in sets:
                sets[k] = shingles(table.column("text")[k].as_py(), size)
            return sets[k]

        left, right, links = np.flatnonzero(chunk == low), np.flatnonzero(chunk == high), []
        for at in range(0, len(left), 64):
            rows = left[at : at + 64]
            bits = np.zeros((len(rows), len(right)), np.int64)
            for word in range(SKETCH_WORDS):
                bits += np.bitwise_count(sketch[rows, word][:, None] ^ sketch[right, word])
            less, more = np.minimum(n[rows][:, None], n[right]), np.maximum(n[rows][:, None], n[right])
            a, b = np.nonzero((bits <= less * (100 - percent) // percent) & (less * 100 >= more * percent) & (component[rows][:, None] != component[right]))
            order = np.argsort(bits[a, b], kind="stable")
            for i, j in zip(rows[a[order]].tolist(), right[b[order]].tolist()):
                one, other = root(int(component[i])), root(int(component[j]))
                if one == other:
                    continue
                common = len(np.intersect1d(shingles_of(i), shingles_of(j), assume_unique=True))
                if 100 * common >= percent * (n[i] + n[j] - common):
                    joined[max(one, other)] = min(one, other)
                    links.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return dealt.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent``; ``component_id`` is the smallest id that links lead to.
    A document without words is linked with nothing.  Rows without an id are
    returned with a null component.  Rows that repeat an id count as one
    document where that id stands for their set.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    outlines = stored(source.select("id", _outline(F.col("text"), shingle_words, percent).alias("o")).select("id", "o.*"), "outlines")
    filled = outlines.filter("n > 0 AND id IS NOT NULL")
    classes = stored(filled.groupBy("digest").agg(F.min("id").alias("node")), "classes")
    one_each = filled.join(broadcast_if_small(classes.withColumnRenamed("node", "id")), ["digest", "id"], "left_semi")
    chosen = stored(one_each.select("id", "n", "sketch"), "class-outlines")

    # Dealt by key once, for both the search of shared keys and the join with them.
    keys = one_each.select("id", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").select("key")
    members = stored(keys.join(shared, "key"), "block-members")
    sketches = chosen.select("id", "n", *(F.get("sketch", F.lit(k)).alias(f"s{k}") for k in range(SKETCH_WORDS)))

    def near(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that their sizes and short sketches allow to be similar, with the bits they differ in."""
        side = lambda name: sketches.select(*(F.col(c).alias(f"{name}_{c}") for c in sketches.columns)).withColumnRenamed(f"{name}_id", name)
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        bits = reduce(Column.__add__, (F.bit_count(F.col(f"a_s{k}").bitwiseXOR(F.col(f"b_s{k}"))) for k in range(SKETCH_WORDS)))
        less, more = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
        allowed = F.floor(less * (100 - percent) / percent)
        return both.select("a", "b", bits.alias("bits"), allowed.alias("allowed"), (less * 100 >= more * percent).alias("sized")).filter("sized AND bits <= allowed").select("a", "b", "bits")

    def verified(pairs: DataFrame, label: str) -> DataFrame:
        pairs = stored(pairs.select("a", "b"), label)
        second = source.select(F.col("id").alias("b"), F.col("text").alias("text_b")).join(broadcast_if_small(pairs), "b")
        firsts = stored(pairs.select("a").distinct(), f"{label}-firsts")
        first = source.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(broadcast_if_small(firsts), "a")
        return stored(second.join(first, "a").filter(_similar(shingle_words, percent)).select("a", "b"), f"{label}-links")

    links, found = None, None
    for turn in range(STAR_ROUNDS + 1):
        placed = members.withColumn("component", F.col("id"))
        if found is not None:
            placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "component")).alias("star"))
        apart = apart.filter("low < high")
        if turn < STAR_ROUNDS:
            pairs = placed.join(apart.select("key", "star.id", "star.component").toDF("key", "star", "star_component"), "key")
            pairs = pairs.filter("component != star_component").select(F.col("star").alias("a"), F.col("id").alias("b")).distinct()
            # one comparison for each document: with the star that looks most alike
            pairs = near(pairs).groupBy("b").agg(F.min(F.struct("bits", "a")).alias("x")).select("x.a", "b")
        else:
            rest = stored(placed.join(apart.select("key"), "key").select("key", "id", "component"), "members-apart")
            sizes = stored(rest.groupBy("key").count(), "block-sizes")
            few = rest.join(sizes.filter(F.col("count") <= FEW_MEMBERS), "key")
            other = few.select("key", F.col("id").alias("b"), F.col("component").alias("other"))
            pairs = near(few.withColumnRenamed("id", "a").join(other, "key").filter("component < other").select("a", "b").distinct())
            many = stored(rest.join(sizes.filter(F.col("count") > FEW_MEMBERS), "key"), "members-of-large-blocks")
            ids = stored(many.select("id").distinct(), "ids-of-large-blocks")
            texts = source.join(broadcast_if_small(ids), "id").dropDuplicates(["id"])
            many = many.join(chosen.select("id", "n", "sketch").dropDuplicates(["id"]), "id").join(texts, "id")
            links = links.union(stored(_links_in_tiles(many, shingle_words, percent), "links-of-large-blocks"))
        new = verified(pairs, f"pairs-{turn}")
        links = new if links is None else links.union(new)
        found = components(links)
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))  # joins the same nodes in one step

    of_class = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    placed = outlines.select("id", "n", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("digest")).alias("digest"))
    placed = placed.join(of_class, "digest", "left")
    return placed.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def without_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each linked group, the one with the smallest id.

    Rows are told apart by their place in the table, so rows that share an id,
    or have none, are dropped only if their own text is a copy.
    """
    rows = numbered(docs, "rows-to-compare")
    groups = stored(similar_documents(rows, shingle_words, percent, ROW, text_col).select(ROW, "component_id"), "similar-groups")
    placed = groups.join(rows.select(ROW, F.col(id_col).alias("id")), ROW)
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", ROW)).alias("first")).select(f"first.{ROW}")
    dropped = stored(groups.select(ROW).join(first, ROW, "left_anti"), "similar-dropped")
    return rows.join(broadcast_if_small(dropped), ROW, "left_anti").select(docs.columns)
