"""Tell a text's language by its characters.

Each language has a character model of order three, smoothed by interpolated
Kneser-Ney: a trigram's count is discounted, and what is taken off is spread
by how many different characters precede the shorter context.  A trigram packs
into one 64-bit number, so the counts are sorted arrays of such numbers.  All
characters of all labelled texts are counted by Spark; each language keeps its
own ``MOST_GRAMS`` most frequent trigrams, so a large one takes no room from a
small one, and the models' size is bounded by the number of languages.

A text gets the language whose model needs the fewest bits per character.  It
is rejected if even that one needs far more than the texts labelled with that
language do: a quantile over all of them, for each language its own.

Only letters count, in small form; anything between two words reads as one
space.  Defined results: NULL, empty and letterless texts are ``und`` with
score 0 and are rejected.  Ties go to the first language in alphabetical order.  Rows without a text or a
label teach nothing; with nothing learnt every text is ``und``.  Other columns
pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from snapfold.llm.batches import annotate, free_name, slices

MOST_GRAMS = 500_000
DISCOUNT = 0.75
SPARE_BITS = 20.0  # a short text may well be one rare word
UNKNOWN = "und"

FOUND = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("bits", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])
_CHAR = np.int64((1 << 21) - 1)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams of all texts in a row, and where each text's begin (with the end of the last).

    A text's letters stand between two spaces; a text without letters has no trigram.
    """
    joined = " \0".join(["", *(t.lower().replace("\0", " ") for t in texts), ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    part = np.flatnonzero(points == 0)
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first character after a letter stands for all up to the next
    keep[part] = True
    own = np.where(letter, points, 32)[keep]
    first = np.cumsum(keep)[part] - 1
    own[first] = 32
    grams = own[:-2] << 42 | own[1:-1] << 21 | own[2:]
    return grams, first


class CharModel:
    """Probabilities of one language, from its packed trigrams and their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int):
        order = np.argsort(grams)
        self.levels = []
        grams, counts = grams[order], counts[order].astype(float)
        for _ in range(3):
            context, at = np.unique(grams >> 21, return_inverse=True)
            total, kinds = np.bincount(at, counts), np.bincount(at)
            self.levels.append((grams, (counts - DISCOUNT) / total[at], context, DISCOUNT * kinds / total))
            shorter = grams & (_CHAR << 21 | _CHAR if len(self.levels) == 1 else _CHAR)
            grams, counts = np.unique(shorter, return_counts=True)
            counts = counts.astype(float)
        self.unseen = 1 / alphabet

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last character of each trigram needs after the first two."""
        p = np.full(len(grams), self.unseen)
        for mask, (known, own, context, left) in zip((_CHAR, _CHAR << 21 | _CHAR, ~np.int64(0)), reversed(self.levels)):
            p = _look_up(known, own, grams & mask, 0.0) + _look_up(context, left, (grams & mask) >> 21, 1.0) * p
        return -np.log2(p)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


class LanguageModels:
    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        alphabet = len(np.unique(grams & _CHAR)) + 1
        self.models = [CharModel(grams[langs == lang], counts[langs == lang], alphabet) for lang in self.langs]
        self.known = np.unique(grams)
        self.table = [np.append(m.bits(self.known), 0.0) for m in self.models]
        self.most_bits = np.full(len(self.langs), np.inf)

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text (rows) in each language, and its number of characters."""
        grams, first = trigrams(texts)
        begin, end = first[:-1], first[1:] - 2  # the last two characters before the next text begin no trigram
        at = np.searchsorted(self.known, grams)
        at[self.known[np.minimum(at, len(self.known) - 1)] != grams] = len(self.known)
        new = np.flatnonzero(at == len(self.known))
        edges = np.stack([begin, np.maximum(end, begin)], 1).ravel()
        out = np.zeros((len(texts), len(self.langs)))
        for k, (model, table) in enumerate(zip(self.models, self.table)):
            own = table[at]
            own[new] = model.bits(grams[new])
            sums = np.append(0.0, np.cumsum(own))
            out[:, k] = sums[edges[1::2]] - sums[edges[::2]]
        return out, np.maximum(end - begin, 0)

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        bits, n = self.bits([t or "" for t in texts.to_pylist()]) if self.langs else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
        each = bits / np.maximum(n, 1)[:, None]
        best = each.argmin(1)
        least = each[np.arange(len(n)), best]
        score = np.where(n > 0, 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1), 0.0)
        langs = [self.langs[b] if k else UNKNOWN for b, k in zip(best.tolist(), n.tolist())]
        allowed = (self.most_bits[best] if self.langs else 0) + SPARE_BITS / np.maximum(n, 1)
        rejected = (n == 0) | (not self.langs) | (least > allowed)
        return [pa.array(langs, pa.string()), pa.array(score), pa.array(least), pa.array(rejected)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 1):
            langs = np.array(part.column(0).to_pylist(), object)
            texts = np.array(part.column(1).to_pylist(), object)
            for lang in set(langs.tolist()):
                grams, first = trigrams(texts[langs == lang].tolist())
                own = np.ones(len(grams) + 2, bool)
                own[first[1:] - 1] = own[first[1:] - 2] = False  # these reach into the next text
                found, n = np.unique(grams[own[: len(grams)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])


def _usual_bits(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    """Bits per character of each labelled text that has letters, in the language that needs the fewest."""
    for batch in batches:
        for part in slices(batch, 1):
            bits, n = models.bits(part.column(1).to_pylist())
            own = n > 0
            yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(own)), pa.array(bits.min(1)[own] / n[own])], ["lang", "bits"])


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of every language in column ``lang``, from all texts that have one."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = labelled.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    most = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MOST_GRAMS).toArrow()
    langs, grams, counts = (most.column(c).to_numpy() for c in ("lang", "gram", "n"))
    models = LanguageModels(langs, grams, counts)
    if models.langs:
        sent = docs.sparkSession.sparkContext.broadcast(models)
        usual = labelled.mapInArrow(lambda b: _usual_bits(b, sent.value), "lang string, bits double")
        for row in usual.groupBy("lang").agg(F.percentile_approx("bits", 0.99, F.lit(10_000)).alias("bits")).collect():
            if row["lang"] in models.langs:
                models.most_bits[models.langs.index(row["lang"])] = 1.5 * row["bits"] + 1
    return models


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column, and that column's name.

    Its fields: ``lang``; ``score``, the probability of that language if all
    are equally likely before; ``bits`` per character; ``rejected``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    name = free_name(docs, "language")
    return annotate(docs, text, name, FOUND, lambda texts: sent.value.identify(texts)), name
