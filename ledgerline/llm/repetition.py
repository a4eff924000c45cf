"""Stretches of a text that repeat a word sequence over and over, and texts without the repeats.

A run is a stretch of consecutive words with a smallest period q (words q
apart are equal) that no neighbouring word continues.  Runs are found with
suffix trees of the words and of their reversal.  A walk round a tree leaves
the depth between every two suffixes that follow each other in order; the
least depth between two suffixes, looked up in constant time, is how many
words they share.  Every run holds a Lyndon word (smallest of its rotations)
of its period's length, which ends where the next smaller suffix begins.
These words are the candidates, extended in both directions.

Only words in a repeated sequence of six can lie in a run of twelve words or
more, so trees are built over such stretches alone.  Words are separated by
ASCII white space.  Null and blank texts have no runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SHORTEST_RUN = 12  # words
GRAM = SHORTEST_RUN // 2  # a run repeats at least so many words in a row
BLOCK_BYTES = 1_000_000  # of text looked at together; a longer text stands alone
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def suffix_tree(words: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, first word's place and end of the edge to every node, by Ukkonen's algorithm.

    The last word must occur once.  Node 0 is the root; a leaf's edge ends at
    the end, and leaves come in the order of their suffixes.
    """
    size = len(words)
    width = max(words) + 1
    child: dict[int, int] = {}
    first, end, parent, link = [0], [0], [0], [0]
    node = edge = depth = waiting = 0
    for place, word in enumerate(words):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = place
            key = node * width + words[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(first)
                first.append(place)
                end.append(size)
                parent.append(node)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                top = first[below]
                long = end[below] - top
                if depth >= long:
                    edge += long
                    depth -= long
                    node = below
                    continue
                if words[top + depth] == word:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(first)
                first += (top, place)
                end += (top + depth, size)
                parent += (node, split)
                link += (0, 0)
                child[key] = split
                child[split * width + word] = split + 1
                first[below] = top + depth
                parent[below] = split
                child[split * width + words[top + depth]] = below
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = place - waiting + 1
    return np.array(parent), np.array(first), np.array(end)


class SharedWords:
    """How many words two suffixes of a sequence have in common, in constant time each."""

    def __init__(self, words: np.ndarray):
        parent, first, end = suffix_tree(words.tolist())
        size, nodes = len(words), len(parent)
        leaf = end == size
        leaf[0] = False
        # Children of a node next to each other, the greatest first word first, as the walk takes the last one pushed.
        by_parent = np.lexsort((-words[first[1:]], parent[1:])) + 1
        bounds = np.searchsorted(parent[by_parent], np.arange(nodes + 1)).tolist()
        children, walk, ahead = by_parent.tolist(), [], [0]
        while ahead:
            node = ahead.pop()
            walk.append(node)
            if bounds[node] < bounds[node + 1]:
                ahead += children[bounds[node] : bounds[node + 1]]
        walk = np.array(walk)
        depth = self._depths(parent, end - first, walk)
        # The lowest point of the walk between two leaves is the node where they part.
        turns = depth[parent[walk]]
        leaves = np.flatnonzero(leaf[walk])
        low = np.minimum.reduceat(turns, np.r_[0, leaves[:-1] + 1])
        self.order = size - depth[walk[leaves]]  # suffixes in order
        self.rank = np.empty(size, np.int64)
        self.rank[self.order] = np.arange(size)
        self.least = [low.astype(np.int32)]  # least[k][i]: the lowest of the 2**k points from i on
        while 2 << (len(self.least) - 1) <= size:
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _depths(parent: np.ndarray, long: np.ndarray, walk: np.ndarray) -> np.ndarray:
        depth = [0] * len(parent)
        above, edge = parent.tolist(), long.tolist()
        for node in walk[1:].tolist():
            depth[node] = depth[above[node]] + edge[node]
        return np.array(depth)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different places ``a`` and ``b``; a place at the end shares nothing."""
        size = len(self.rank)
        shared = np.zeros(len(a), np.int64)
        inside = np.flatnonzero((a < size) & (b < size))
        x, y = self.rank[a[inside]], self.rank[b[inside]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.least[k]
            shared[inside[here]] = np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return shared


def _next_smaller(rank: list[int]) -> list[int]:
    """For every place the next one with a smaller rank, or the end."""
    found, open_places = [len(rank)] * len(rank), []
    for place, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return found


def runs_of(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Rows of start, length and period of all runs of at least ``shortest`` words and two periods, by start and period.

    ``words`` are numbers above 0, equal for equal words.
    """
    size = len(words)
    if size < 2:
        return np.zeros((0, 3), np.int64)
    ahead = SharedWords(np.r_[words, 0])
    rank = ahead.rank[:size]
    start = np.tile(np.arange(size), 2)
    other = np.r_[_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())].astype(np.int64)
    start, other = start[other < size], other[other < size]
    right = ahead(start, other)
    del ahead
    left = SharedWords(np.r_[words[::-1], 0])(size - start, size - other)
    left[start == 0] = 0
    period, length = other - start, other - start + left + right
    long = length >= np.maximum(shortest, 2 * period)
    found = np.unique(np.c_[start - left, period, length][long], axis=0)
    return found[:, [0, 2, 1]]


def repeating_places(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that can lie in a run, and a number for each unbroken stretch of them.

    ``text`` numbers the text of each word.  Chance likeness of hashes only adds places.
    """
    places, stretch = np.arange(len(words)), text
    factors = np.random.default_rng(5).integers(1, 2**63, GRAM + 1, np.uint64) | np.uint64(1)
    while len(places) >= SHORTEST_RUN:
        now = words[places].astype(np.uint64)
        last = len(now) - GRAM + 1
        grams = stretch[:last].astype(np.uint64) * factors[GRAM]
        for k in range(GRAM):
            grams += now[k : last + k] * factors[k]
        grams ^= grams >> np.uint64(29)
        whole = np.flatnonzero(stretch[:last] == stretch[GRAM - 1 :])
        order = whole[np.argsort(grams[whole])]
        same = grams[order[1:]] == grams[order[:-1]]
        again = order[np.r_[same, False] | np.r_[False, same]]
        edges = np.zeros(len(now) + 1, np.int32)
        edges[again] += 1
        edges[again + GRAM] -= 1
        kept = np.cumsum(edges[:-1]) > 0
        # A stretch ends where a place was left out or the old stretch ended.
        breaks = np.r_[True, (places[1:] != places[:-1] + 1) | (stretch[1:] != stretch[:-1]) | (kept[1:] != kept[:-1])]
        numbers = np.cumsum(breaks)
        kept &= np.bincount(numbers)[numbers] >= SHORTEST_RUN
        if kept.all():
            break
        places, stretch = places[kept], numbers[kept]
    else:
        return places[:0], stretch[:0]
    return places, stretch


def _runs_in_block(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts (start, length, period), starts counted over all words, by start and period; and text bounds."""
    number = defaultdict(count(1).__next__)
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, sizes.sum())
    places, stretch = repeating_places(words, np.repeat(np.arange(len(texts)), sizes))
    bounds = np.r_[0, np.cumsum(sizes)]
    if not len(places):
        return np.zeros((0, 3), np.int64), bounds
    # Between stretches stands a word that occurs once, so no run crosses.
    ends = np.flatnonzero(np.diff(stretch)) + 1
    joined = np.insert(words[places], ends, len(number) + 1 + np.arange(len(ends)))
    origin = np.insert(places, ends, -1)
    joined = np.unique(joined, return_inverse=True)[1] + 1
    runs = runs_of(joined)
    runs[:, 0] = origin[runs[:, 0]]
    return runs, bounds


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        data = text.as_py() or b""
        if held and size + len(data) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(data.split())
        size += len(data)
    if held:
        yield held


def repetition(text: Column) -> Column:
    """``runs`` (start, length, period in words, by start and period) and ``collapsed`` of a text.

    The collapsed text has one space between words and keeps only the first
    period of each run.
    """

    @arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, counts, collapsed = [np.zeros((0, 3), np.int64)], [], []
            for texts in _blocks(batch):
                found, bounds = _runs_in_block(texts)
                owner = np.searchsorted(bounds, found[:, 0], "right") - 1
                counts.append(np.bincount(owner, minlength=len(texts)))
                edges = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(edges, found[:, 0] + found[:, 2], 1)
                np.add.at(edges, found[:, 0] + found[:, 1], -1)
                kept = np.cumsum(edges) == 0
                changed = set(owner.tolist())
                for n, words in enumerate(texts):
                    collapsed.append(b" ".join(compress(words, kept[bounds[n] :].tolist()[: len(words)]) if n in changed else words))
                found[:, 0] -= bounds[owner]
                runs.append(found)
            every = np.concatenate(runs)
            offsets = np.r_[0, np.cumsum(np.concatenate(counts))] if counts else np.zeros(1)
            values = pa.StructArray.from_arrays([pa.array(every[:, k]) for k in range(3)], fields=list(RUN))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(F.coalesce(text, F.lit("")))


def longest_run(runs: Column) -> Column:
    """The run with the most words, then the smallest start, then the smallest period; null if there is none."""
    ordered = F.array_sort(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    first = F.get(ordered, F.lit(0))
    return F.when(F.size(runs) > 0, F.struct(first["start"].alias("start"), (-first["less"]).alias("length"), first["period"].alias("period")))
