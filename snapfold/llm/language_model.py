"""Score whole texts by a language model that is trained on part of the corpus.

Words are what stands between ASCII white space, capitals as small letters; a
text ends with one more token.  Spark counts the words of all training texts.
A gated recurrent network then tells each next word from all before it in the
text: first its class, then, for the ``SHORTLIST`` most frequent words, the
word.  Rarer words have classes by their last letters, in which a word has its
share of the training count, with one added for each word and one left for all
words never seen.  So every text has a probability, and those of all words add
up to one.

The network is trained on every training text, each once, in ``ROUNDS``.  In
a round each partition trains from the same weights on its own texts, and the
weights are then averaged, weighted by words, in two steps so that no task
gets more than a share of them.  Texts are scored whole: the network's state
goes on from window to window.

The counts of the ``COMMON`` most frequent words go to every task, which bounds
what is broadcast; the others are joined by a 64-bit hash.

Defined results: a NULL or empty text is its end token alone.  Without training
texts every word counts as never seen.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from snapfold.llm.batches import annotate, slices
from snapfold.llm.recurrent import Recurrent
from snapfold.sources.spool import Spool

SHORTLIST = 1_024
RARE_CLASSES = 24
COMMON = 200_000
ROUNDS = (1, 3, 12)  # shares of the training texts in the rounds
LONGEST_COMMON = 64  # bytes
TOGETHER = 32 << 20  # bytes of text that one run of the network takes
SPLIT = 8 << 20  # bytes of text that are split into words at once
BLOCK = 4_096
END = b"\n"  # no word holds white space


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and how many each text has."""
    texts = texts.view(pa.string()) if pa.types.is_binary(texts.type) else texts
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = found.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    owner = pc.list_parent_indices(found).filter(real).to_numpy()
    return words.filter(real).cast(pa.binary()), np.bincount(owner, minlength=len(texts))


def rare_class(word: bytes) -> int:
    tail = word.rstrip(b".,;:!?")[-2:] or word[-1:]
    return (tail[0] + 7 * tail[-1]) % RARE_CLASSES


class Words:
    """Counts of the most frequent training words, and what is known of all others together."""

    def __init__(self, words: list[bytes], counts: np.ndarray, total: int, distinct: int, rare: np.ndarray, rare_kinds: np.ndarray):
        number = {w: i for i, w in enumerate(words)}
        self.end = number.setdefault(END, len(words))
        counts = np.append(counts, 0)[: len(number)].astype(float)
        self.total, self.distinct = total, distinct
        self.shortlist = min(SHORTLIST, len(number))
        if self.end >= self.shortlist:  # the end of a text is always told as a word
            last = list(number)[self.shortlist - 1]
            number[last], number[END] = self.end, self.shortlist - 1
            counts[[self.end, self.shortlist - 1]] = counts[[self.shortlist - 1, self.end]]
            self.end = self.shortlist - 1
        listed = sorted(number, key=number.get)
        self.listed = pa.array(listed, pa.binary())
        self.target = np.arange(len(listed), dtype=np.int32)
        self.target[self.shortlist :] = [self.shortlist + rare_class(w) for w in listed[self.shortlist :]]
        group = self.target[self.shortlist :] - self.shortlist
        rare = rare + np.bincount(group, counts[self.shortlist :], RARE_CLASSES)
        rare_kinds = rare_kinds + np.bincount(group, minlength=RARE_CLASSES)
        self.share = counts[: self.shortlist] + 1, rare + 1
        self.log_count = np.log10(counts + 1)  # of a word's count and one more
        self.log_class = np.log10(rare + rare_kinds + 1)
        self.known = counts > 0

    def network(self, seed: int = 1) -> Recurrent:
        return Recurrent(self.shortlist, RARE_CLASSES, *self.share, seed)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Numbers of the texts' words (-1: not among the common), their targets, where texts begin, and the words not common."""
        own, n = split(texts)
        first = np.append(0, np.cumsum(n + 1))
        at = np.full(first[-1], self.end)
        is_word = np.ones(len(at), bool)
        is_word[first[1:] - 1] = False
        found = pc.index_in(own, self.listed)
        at[is_word] = pc.fill_null(found, -1).to_numpy()
        rare = own.filter(found.is_null()).to_pylist()
        targets = self.target[at]
        targets[at < 0] = [self.shortlist + rare_class(w) for w in rare]
        return at, targets, first, rare

    def targets(self, texts: pa.Array) -> list[np.ndarray]:
        _, targets, first, _ = self.read(texts)
        return np.split(targets, first[1:-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0, SPLIT):
            own, n = split(part.column(0))
            words, counts = own.value_counts().flatten()
            yield pa.RecordBatch.from_arrays([words, counts], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(n)])], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes) and ``n`` over all rows of the one column of ``texts``."""
    return texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rare_class(word: Column) -> Column:
    """As ``rare_class``, for counted words."""

    @F.pandas_udf("int")
    def run(words):
        return words.map(rare_class).astype("int32")

    return run(word)


def _know(counts: DataFrame) -> Words:
    listed = counts.filter(F.octet_length("word") <= LONGEST_COMMON).orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    words, n = listed.column("word").to_pylist(), listed.column("n").to_numpy()
    grouped = counts.groupBy(_rare_class(F.col("word")).alias("part")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    rare, kinds = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    for row in grouped:
        rare[row["part"]], kinds[row["part"]] = row["n"], row["kinds"]
    total, distinct = int(rare.sum()), int(kinds.sum())
    part = np.fromiter(map(rare_class, words), np.int64, len(words))
    rare -= np.bincount(part, n, RARE_CLASSES)
    kinds -= np.bincount(part, minlength=RARE_CLASSES)
    return Words(words, n, total, distinct, rare, kinds)


def _average(parts: DataFrame, *by: str) -> DataFrame:
    def mean(table: pa.Table) -> pa.Table:
        weight = table.column("weight").to_numpy()
        values = np.stack([np.frombuffer(v, np.float32) for v in table.column("values").to_pylist()])
        own = (weight @ values / weight.sum()).astype(np.float32).tobytes()
        return pa.table({"block": table.column("block")[:1], "task": table.column("task")[:1], "weight": [float(weight.sum())], "values": pa.array([own], pa.binary())})

    return parts.groupBy(*by).applyInArrow(mean, parts.schema)


def train(texts: DataFrame, words: Words) -> Recurrent:
    """A network trained on every text in the one column of ``texts``."""
    network, context = words.network(), texts.sparkSession.sparkContext
    known = context.broadcast(words)
    turn = F.pmod(F.xxhash64(texts.columns[0]), F.lit(sum(ROUNDS)))
    for i, share in enumerate(ROUNDS):
        start = context.broadcast(network.flat())

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, learnt = known.value.network(), 0
            own.load(start.value)
            seen = own.fresh()
            for batch in batches:
                for part in slices(batch, 0, TOGETHER):
                    read = [t for some in slices(part, 0, SPLIT) for t in known.value.targets(some.column(0))]
                    own.train(read, known.value.end, seen)
                    learnt += sum(map(len, read))
            if learnt:
                flat = own.flat()
                blocks = [flat[k : k + BLOCK].tobytes() for k in range(0, len(flat), BLOCK)]
                task = xxhash.xxh32_intdigest(flat.tobytes()) % 256
                columns = [range(len(blocks)), [task] * len(blocks), [float(learnt)] * len(blocks), blocks]
                kinds = [pa.int32(), pa.int32(), pa.float64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["block", "task", "weight", "values"])

        own = texts.filter((turn >= sum(ROUNDS[:i])) & (turn < sum(ROUNDS[:i]) + share))
        parts = own.mapInArrow(run, "block int, task int, weight double, values binary")
        blocks = _average(_average(parts, "block", "task"), "block").select("block", "values").collect()
        if blocks:  # a fixed number of weights
            network.load(np.concatenate([np.frombuffer(b["values"], np.float32) for b in sorted(blocks)]))
    return network


FOUND = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("base", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("others", T.ArrayType(T.LongType())),
])


def _look_up(texts: pa.Array, words: Words) -> tuple[list[np.ndarray], list[pa.Array]]:
    """Targets of each text, and what the common words say of it."""
    at, targets, first, rare = words.read(texts)
    common, starts = at >= 0, first[:-1]
    logs = np.where(common, words.log_count[at], 0)
    in_class = targets >= words.shortlist
    shared = np.where(in_class, logs - words.log_class[np.where(in_class, targets - words.shortlist, 0)], 0)
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in rare], np.uint64).view(np.int64)
    sums = [np.add.reduceat(common & words.known[at], starts, dtype=np.int64), np.add.reduceat(logs, starts), np.add.reduceat(shared, starts)]
    others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~common))[first], pa.int32()), pa.array(hashes))
    return np.split(targets, first[1:-1]), [pa.array(np.diff(first)), *map(pa.array, sums), others]


def _score(texts: pa.RecordBatch, words: Words, network: Recurrent) -> list[pa.Array]:
    """``FOUND`` of each text; ``others`` are hashes of the words whose counts are still to be added."""
    targets, found = zip(*(_look_up(part.column(0), words) for part in slices(texts, 0, SPLIT)))
    n, n_known, base, shared, others = map(pa.concat_arrays, zip(*found))
    score = network.score([t for part in targets for t in part], words.end) / np.log(10)
    return [n, n_known, base, pa.array(score + shared.to_numpy()), others]


def score_texts(docs: DataFrame, is_training: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc``, ``n_tokens``, ``n_known`` (words seen in training), ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the text: by word counts with one
    added to each, and by the network.  ``is_training`` says of each row
    whether the model may learn from it.
    """
    spool, context = Spool(docs.sparkSession), docs.sparkSession.sparkContext
    texts = docs.filter(is_training).select(F.col(text).alias("text"))
    counts = spool.write(count_words(texts))
    words = _know(counts)
    known, network = context.broadcast(words), context.broadcast(train(texts, words))
    own = docs.select(F.col(doc), F.col(text).alias("text"))
    own = annotate(own, "text", "found", FOUND, lambda t: _score(pa.record_batch([t], ["text"]), known.value, network.value), TOGETHER)
    own = spool.write(own.select(F.monotonically_increasing_id().alias("row"), doc, "found.*"))

    counted = counts.select(F.xxhash64("word").alias("hash"), F.col("n"))
    more = own.select("row", F.explode("others").alias("hash")).join(counted, "hash", "left").groupBy("row")
    more = more.agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    each = float(np.log10(words.total + words.distinct + 1))
    return own.join(more, "row", "left").select(
        doc,
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
