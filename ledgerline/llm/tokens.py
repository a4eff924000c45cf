"""Token counts of whole texts by a public tokenizer file.

Texts are cut at places where no token can span the cut, and the distinct
segments of a slice are encoded together, in batches of bounded bytes.  Only
lengths leave the encoder.  A segment seen before is looked up, not encoded
again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2_000_000  # text that is cut into segments at once
BATCH_BYTES = 500_000  # text that is encoded at once
REMEMBERED_SEGMENTS = 1_000_000  # per Python worker, about 200 MB

# A byte-level pre-tokenizer never joins a visible character with the blank after it.
_SEGMENTS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_BLANK_FIRST = re.compile(r"[^\S \n][ \n]")
_CUTS = re.compile(r"(?<=\S)(?=[ \n])")


def segments(text: str) -> list[str]:
    """The text in order, cut only before a blank that follows a visible character."""
    if _OTHER_BLANK_FIRST.search(text):
        return _CUTS.split(text)
    return _SEGMENTS.findall(text)


def text_slices(texts: Iterable[str | None], most_bytes: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Runs of texts of at most about ``most_bytes`` characters; a longer text stands alone. Null is empty."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > most_bytes:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class SegmentMemory:
    """What an encoder gives for each segment, kept for a bounded number of them."""

    def __init__(self, tokenizer_file: str, value: Callable):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.value, self.known = Tokenizer.from_file(tokenizer_file), value, {}

    def learn(self, texts: list[list[str]]) -> dict:
        """Encodes the segments not known yet, in batches balanced by bytes."""
        if len(self.known) > REMEMBERED_SEGMENTS:
            self.known = {}
        known = self.known
        new = {s for parts in texts for s in parts if s not in known}
        for batch in text_slices(new, BATCH_BYTES):
            for segment, encoded in zip(batch, self.tokenizer.encode_batch(batch, add_special_tokens=False)):
                known[segment] = self.value(encoded)
        return known


_memories: dict[tuple[str, str], SegmentMemory] = {}


def segment_memory(tokenizer_file: str, kind: str, value: Callable) -> SegmentMemory:
    """The memory of this Python worker, which later tasks use again."""
    if (tokenizer_file, kind) not in _memories:
        _memories[tokenizer_file, kind] = SegmentMemory(tokenizer_file, value)
    return _memories[tokenizer_file, kind]


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text without begin or end tokens; 0 for null and empty texts.

    For byte-level tokenizers that add no blank before a text.  Special strings
    inside a text count as the tokenizer's default has them.
    """

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = segment_memory(tokenizer_file, "length", lambda encoded: len(encoded.ids))
        for batch in batches:
            counts: list[int] = []
            for texts in text_slices(x.as_py() for x in batch):
                parts = [segments(t) for t in texts]
                length = memory.learn(parts).__getitem__
                counts += [sum(map(length, p)) for p in parts]
            yield pa.array(counts, pa.int64())

    return F.coalesce(count(text), F.lit(0))
