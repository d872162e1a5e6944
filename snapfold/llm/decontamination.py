"""Find benchmark passages in training documents.

A word is a run of digits, letters a to z (capitals count as small) and
characters beyond ASCII.  Every ten consecutive words of a benchmark item form
a window; an item of one to nine words is one window.  The hashes of all
windows go to the tasks as one sorted array, and each task slides the same
windows over its documents, verifies every hash that it meets against the
item's words, and marks the words of the document inside it.

The windows sent at once are limited to ``WINDOWS_AT_ONCE``.  A larger
benchmark is taken in several parts, each a pass over the documents that adds
to what the passes before have marked.

Defined results: a document without words (NULL, empty, punctuation only) has
no marked words.  Items without words never match.  Items with equal text are
all reported, each ``item_id`` once; NULL ids mark words but are not listed.
Repeated document rows are judged alike and all kept; an empty benchmark marks
nothing.  Columns other than those named in the arguments are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from snapfold.llm.batches import annotate, free_name, text_bytes
from snapfold.sources.spool import Spool

WINDOW = 10
WINDOWS_AT_ONCE = 2_000_000

#: Capitals to small letters; bytes that are in no word to spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.LongType())),
])


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of ``length`` word numbers from each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = (out ^ ids[starts + k].astype(np.uint64)) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


class Windows:
    """All windows of some benchmark items, by length, in order of their hashes."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        ids, starts, owners = [], {}, {}
        for owner, (_, text) in enumerate(items):
            length, first = min(window, len(text)), len(ids)
            ids.extend(self.numbers.setdefault(w, len(self.numbers) + 1) for w in text)
            starts.setdefault(length, []).extend(range(first, first + len(text) - length + 1))
            owners.setdefault(length, []).extend([owner] * (len(text) - length + 1))
        self.ids = np.array(ids, np.int64)
        self.by_length = {}
        for length, own in starts.items():
            hashes = _hashes(self.ids, np.array(own), length)
            order = np.argsort(hashes, kind="stable")
            self.by_length[length] = hashes[order], np.array(own)[order], np.array(owners[length])[order]

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of every window that occurs in a row of word numbers (0: in no item)."""
        found = [(np.zeros(0, np.int64),) * 3]
        ends = np.append(np.flatnonzero(ids == 0), len(ids))
        gaps = np.diff(ends, prepend=-1) - 1
        for length, (hashes, starts, owners) in self.by_length.items():
            runs = gaps >= length
            at = _ranges(ends[runs] - gaps[runs], gaps[runs] - length + 1)
            own = _hashes(ids, at, length)
            low = np.searchsorted(hashes, own, "left")
            n = np.searchsorted(hashes, own, "right") - low
            at, window = np.repeat(at, n), _ranges(low, n)
            same = np.ones(len(at), bool)
            for k in range(length):
                same &= ids[at + k] == self.ids[starts[window] + k]
            found.append((at[same], at[same] + length, owners[window[same]]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... n[0] numbers in all, then the same for the others."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _mark(texts: pa.Array, windows: Windows) -> list[pa.Array]:
    own = [words(text) for text in text_bytes(texts)]
    n_words = [len(w) for w in own]
    first = np.cumsum([0, *(n + 1 for n in n_words)])  # texts stand in one row of words, with an empty one after each
    ids = np.fromiter(map(windows.numbers.get, chain.from_iterable(w + [b""] for w in own), repeat(0)), np.int64, first[-1])
    starts, stops, owners = windows.matches(ids)
    inside = np.zeros(len(ids) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, stops, -1)
    spans, items = [[] for _ in own], [set() for _ in own]
    for start, stop in np.flatnonzero(np.diff(np.cumsum(inside) > 0, prepend=False)).reshape(-1, 2).tolist():
        text = np.searchsorted(first, start, "right") - 1
        spans[text].append({"start": start - first[text], "stop": stop - first[text]})
    for text, owner in zip((np.searchsorted(first, starts, "right") - 1).tolist(), owners.tolist()):
        items[text].add(windows.names[owner])
    kinds = [pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})), pa.list_(pa.int64())]
    return [pa.array(x, kind) for x, kind in zip((n_words, spans, [sorted(i - {None}) for i in items]), kinds)]


def _parts(benchmark: DataFrame, window: int, at_once: int) -> Iterator[Windows]:
    """The benchmark's windows, at most ``at_once`` together unless one item has more."""
    items, held = [], 0
    for name, text in benchmark.toLocalIterator():
        if own := words((text or "").encode()):
            n = max(1, len(own) - window + 1)
            if items and held + n > at_once:
                yield Windows(items, window)
                items, held = [], 0
            items.append((name, own))
            held += n
    yield Windows(items, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    windows_at_once: int = WINDOWS_AT_ONCE,
) -> tuple[DataFrame, str]:
    """``docs`` with a struct column, and that column's name.

    Its fields: ``n_words``; ``n_hit``, how many of them lie in a benchmark
    window; ``spans``, the runs of such words as [start, stop) word positions;
    ``items``, the ids of the items whose windows occur.
    """
    spark, spool, found = docs.sparkSession, None, []
    own = docs.columns
    for part in _parts(benchmark.select(F.col(item).cast("long"), F.col(item_text)), window, windows_at_once):
        if found:
            spool = spool or Spool(spark)
            docs = spool.write(docs)
        sent = spark.sparkContext.broadcast(part)
        found.append(free_name(docs, "found"))
        docs = annotate(docs, text, found[-1], FOUND, lambda texts, sent=sent: _mark(texts, sent.value))
    spans = F.concat(*(F.col(f)["spans"] for f in found))
    hit = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["stop"] - 1)))
    summary = F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(f)["items"] for f in found)))).alias("items"),
    )
    return docs.select(*own, summary.alias(found[0])), found[0]


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    marked, found = find_passages(docs, benchmark, **options)
    return marked.filter(F.col(found)["n_hit"] == 0).drop(found)
