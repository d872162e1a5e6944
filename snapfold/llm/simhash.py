"""Group near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the hashes of the text's
shingles have it.  Two documents are linked if their fingerprints differ in at
most four bits; groups are what links connect.

Fingerprints that close are found through the binary Golay code.  The 64 bits
are cut into three segments of at most 23 bits, and each segment is decoded to
the codewords near it: the one within three bits and, if that is three away,
the five at four bits.  Segments at most two bits apart share a codeword.  Four
differing bits leave two segments with at most two between them, so two linked
fingerprints share the codewords of a pair of segments, of which one at most is
not the nearest.  The numbers of such pairs of codewords are the keys under
which fingerprints meet; every pair that meets is then compared.

Equal fingerprints are one row from the start, and a crowd of near copies costs
one link each.

Defined results: texts without words (NULL, empty) have fingerprint zero and are linked like any
other; rows with a NULL id are left out; rows that share an id are one document.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from snapfold.llm.batches import annotate, text_bytes
from snapfold.llm.crowds import find_links
from snapfold.operators.components import connected_components
from snapfold.sources.spool import Spool

SHINGLE = 4
MOST_BITS = 4
MOST_TOGETHER = 200_000
SEED = 42

_GENERATOR = 0b101011100011  # of the binary Golay code of length 23
_SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    words = text.lower().split()  # of bytes: A to Z only, and ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][: max(1, len(words) - shingle + 1)]
    stops = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[i : i + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with a column ``simhash`` of struct<bits>: the fingerprint as a signed 64-bit integer."""

    def run(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle) for t in text_bytes(texts)], np.uint64)
        return [pa.array(found.view(np.int64))]

    return annotate(docs, text, "simhash", T.StructType([T.StructField("bits", T.LongType())]), run)


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for k in range(22, 10, -1):
        rest ^= np.where(rest >> k & 1, _GENERATOR << (k - 11), 0)
    return rest


@lru_cache(1)
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bit patterns of at most four bits that have it, fewest bits first, and their number."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    own = _syndromes(patterns)
    order = np.argsort(own, kind="stable")
    n = np.bincount(own, minlength=2048)
    table = np.zeros((2048, n.max()), np.int64)
    table[own[order], np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)] = patterns[order]
    return table, n


def codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords near each 23-bit segment, nearest first, and how many there are."""
    table, n = _errors()
    own = _syndromes(segment)
    return (segment[:, None] ^ table[own]) >> 11, n[own]


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and the position of the fingerprint that each belongs to."""
    near = [codewords((prints.view(np.uint64) >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in _SEGMENTS]
    found, owners = [], []
    for pair, ((a, na), (b, nb)) in enumerate(combinations(near, 2)):
        for i, j in [(0, 0), *((i, 0) for i in range(1, a.shape[1])), *((0, j) for j in range(1, b.shape[1]))]:
            own = np.flatnonzero((i < na) & (j < nb))
            found.append(pair << 24 | a[own, i] << 12 | b[own, j])
            owners.append(own)
    return np.concatenate(found), np.concatenate(owners)


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    most_bits: int = MOST_BITS, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest id among the document's near duplicates."""
    spool = Spool(docs.sparkSession)
    own = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id IS NOT NULL")
    own = spool.write(fingerprints(own, "text", shingle).select("doc_id", F.col("simhash.bits").alias("fingerprint")))
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    def spread(batches):
        for batch in batches:
            prints, first = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for i in range(0, len(prints), 10_000):
                found, at = keys(prints[i : i + 10_000])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (found, first[i + at], prints[i + at]))], ["key", "node", "value"])

    met = distinct.mapInArrow(spread, "key long, node long, value long")
    near = lambda prints: lambda a, b: np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= most_bits
    edges = find_links(met, near, most_together, spool)
    same_id = own.select(F.col("doc_id").alias("b"), "fingerprint").join(distinct, "fingerprint")
    repeated = own.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).filter("x != y")
    edges = edges.unionByName(same_id.join(repeated.select(F.col("doc_id").alias("b")), "b", "left_semi").select(F.col("first").alias("a"), "b"))
    labels = connected_components(edges)
    classes = distinct.join(labels.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("fingerprint", F.coalesce("label", "first").alias("component_id"))
    return own.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, doc: str = "doc_id", **options) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id; their columns as they were."""
    found = near_duplicates(docs, doc, **options)
    dropped = Spool(docs.sparkSession).write(found.filter("doc_id != component_id").select(F.col("doc_id").alias(doc)).distinct())
    return docs.join(dropped, doc, "left_anti").select(docs.columns)
