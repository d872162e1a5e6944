"""Byte-level BPE: encode whole texts to token ids and decode them again.

A text is first cut into pieces (words with their leading space, numbers,
punctuation, white space, English contractions), then the bytes of each piece
are merged pair by pair in the order of the vocabulary's ranks.

The cuts are found for many texts at once without a regular expression.  Each
code point has a class; class and following characters give a symbol; each
symbol is a function from the state before it to the state after it.  An
associative scan composes these functions over growing distances until each
composition no longer depends on where it began, and a cut is where state and
symbol say that no piece goes on.  The functions that can arise are few, so
composing two is one look-up in a table.

Merging is done for all new pieces of some texts at once, and what it gives is
kept in a cache of bounded size.

Defined results: NULL and empty texts have no tokens and decode to an empty
text.  Repeated rows are encoded alike.  Very long texts are cut at a place
where a piece starts anyway and encoded part by part.  Other columns pass
through, whatever their names.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, types as T

from snapfold.llm.batches import annotate, free_name

CACHED_PIECES = 400_000
PART_CHARS = 2_000_000
MERGED_TOGETHER = 64  # bytes; longer pieces are merged one by one
_WHITE_AFTER_TEXT = re.compile(r"\S(?=\s)")

ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("offsets", T.BinaryType()),
])
DECODED = T.StructType([T.StructField("bytes", T.BinaryType())])

# Symbols.  LAST is the last white space before other text; SPACE is the same
# when it is " ", which joins what follows.  SHORT and LONG are the apostrophe
# of a contraction with one or two letters.
LETTER, NUMBER, OTHER, WHITE, LAST, SPACE, SHORT, LONG, END = range(9)
# States: what the piece under way is, or how many letters a contraction still takes.
IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_SPACE, ONE_MORE, TWO_MORE, CLOSED = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece starts with it."""
    if symbol == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, AFTER_SPACE):
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    after = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, WHITE: IN_WHITE, LAST: CLOSED, SPACE: AFTER_SPACE, END: CLOSED}.get(symbol, IN_OTHER)
    joins = state == after or state == AFTER_SPACE and after in (IN_LETTERS, IN_NUMBERS, IN_OTHER)
    return after, not joins or symbol in (LAST, SPACE, END)


class _Scan:
    """Every function from states to states that a run of symbols can be, and their compositions."""

    def __init__(self):
        self.starts = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
        found = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
        self.of_symbol = [found.index(f) for f in found]
        for f in found:  # grows while functions are found
            for g in found[:9]:
                if (h := tuple(g[s] for s in f)) not in found:
                    found.append(h)
        at = {f: i for i, f in reversed(list(enumerate(found)))}
        self.n = len(found)
        self.then = np.array([at[tuple(g[s] for s in f)] for f in found for g in found], np.uint16)
        self.constant = np.array([len(set(f)) == 1 for f in found])
        self.ends_in = np.array([f[CLOSED] for f in found], np.uint8)
        self.of_symbol = np.array(self.of_symbol, np.uint16)

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        runs, reach = self.of_symbol[symbols], 1
        while reach < len(runs) and not self.constant[runs[reach:]].all():
            runs[reach:] = self.then[runs[:-reach].astype(np.uint32) * self.n + runs[reach:]]
            reach *= 2
        before = np.append(np.uint8(CLOSED), self.ends_in[runs[:-1]])
        return self.starts.ravel()[before * np.uint8(9) + symbols]


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for each code point, as the tokenizer library's own patterns see them."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([b]): b for b in range(256)}
    out = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        one = tiktoken.Encoding(kind, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        out[_code_points(bytes(one.encode_ordinary(points)).decode())] = kind
    return out


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


_scan = lru_cache(1)(_Scan)


def piece_starts(text: str, ends: np.ndarray | None = None) -> np.ndarray:
    """Positions in ``text`` at which a piece starts.

    ``ends`` are positions of characters that only part one text from the next
    and are pieces of their own.
    """
    points = _code_points(text)
    symbols = _classes()[points]
    if ends is not None:
        symbols[ends] = END
    white = symbols == WHITE
    last = np.flatnonzero(white[:-1] & ~white[1:] & (symbols[1:] != END))
    for at in np.flatnonzero(points == 39).tolist():
        following = text[at + 1 : at + 3]
        if following[:1] in ("s", "t", "m", "d"):
            symbols[at] = SHORT
        elif following in ("re", "ve", "ll"):
            symbols[at] = LONG
    symbols[last] = np.where(points[last] == 32, np.uint8(SPACE), np.uint8(LAST))
    return np.flatnonzero(_scan().piece_starts(symbols)) if text else np.zeros(0, np.int64)


def _parts(text: str) -> list[str]:
    """The text, cut where white space follows other characters if it is very long."""
    out, start = [], 0
    while len(text) - start > PART_CHARS:
        cut = _WHITE_AFTER_TEXT.search(text, start + PART_CHARS)
        if not cut:
            break
        out.append(text[start : cut.end()])
        start = cut.end()
    return [*out, text[start:]]


class Vocabulary:
    """Ranks of a ``.tiktoken`` file: one base64 token and its id on each line."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.tokens[i] = token
        self.cache: dict[bytes, bytes] = {}
        bits = len(self.tokens).bit_length()
        pairs = {
            self.ranks[t[:i]] << bits | self.ranks[t[i:]]: r
            for t, r in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.bits = np.int64(bits)
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*(pairs[k] for k in self.pairs[:-1].tolist()), len(self.tokens)], np.int32)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as f:
            return cls(f.read())

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: the adjacent pair of the lowest rank is joined first, the leftmost of equals."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(r, i) for i, pair in enumerate(pairwise(parts)) if (r := self.ranks.get(b"".join(pair))) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if parts[i] is None or j == len(parts) or parts[i] + parts[j] != self.tokens[rank]:
                continue  # one of the two has been joined with another since
            parts[i], parts[j] = self.tokens[rank], None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self.ranks.get(parts[a] + parts[b])) is not None:
                    heappush(waiting, (r, a))
        return [self.ranks[p] for p in parts if p is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that two tokens make together, or the number of tokens where they make none."""
        pair = left.astype(np.int64) << self.bits | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], np.int32(len(self.tokens)))

    def _merge_alike(self, pieces: list[bytes]) -> list[bytes]:
        """Ids, as bytes, of pieces of one length: each round joins one pair of every piece that has one."""
        byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        ids = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)].reshape(len(pieces), -1)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        own, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(own):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(own), int)
            low = ranks[np.arange(len(own)), at] if ranks.shape[1] else np.full(len(own), len(self.tokens))
            done = low == len(self.tokens)
            width, ready = ids.shape[1] * 4, ids[done].astype("<u4").tobytes()
            for k, i in enumerate(own[done].tolist()):
                out[i] = ready[k * width : (k + 1) * width]
            own, ids, ranks, at, low = (x[~done] for x in (own, ids, ranks, at, low))
            if not len(own):
                break
            rows, columns = np.arange(len(own)), np.arange(ids.shape[1] - 1)
            ids[rows, at] = low
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            for ok, first in ((at > 0, at - 1), (at < ids.shape[1] - 1, at)):
                r, c = rows[ok], first[ok]
                ranks[r, c] = self._ranks(ids[r, c], ids[r, c + 1])
        return out

    def _remember(self, pieces: set[bytes]) -> None:
        alike: dict[int, list[bytes]] = {}
        for piece in pieces:
            alike.setdefault(len(piece), []).append(piece)
        for length, own in alike.items():
            if length > MERGED_TOGETHER:
                self.cache.update((p, np.array(self.merge(p), "<u4").tobytes()) for p in own)
                continue
            for i in range(0, len(own), 10_000):
                some = own[i : i + 10_000]
                self.cache.update(zip(some, self._merge_alike(some)))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids and the byte positions of its pieces, as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        out: list = [None] * len(texts)
        whole = [i for i, t in enumerate(texts) if len(t) <= PART_CHARS]
        for i, found in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = found
        for i in (i for i, found in enumerate(out) if found is None):
            own, at = [], 0
            for part in _parts(texts[i]):
                [(ids, starts)] = self._encode([part])
                own.append((ids, starts + at))
                at += len(part.encode())
            out[i] = b"".join(x for x, _ in own), np.concatenate([x for _, x in own])
        return [(ids, starts.astype("<u4").tobytes()) for ids, starts in out]

    def _encode(self, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
        if not texts:
            return []
        joined = "\n".join([*texts, ""])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(joined, ends)
        last = np.searchsorted(starts, ends)
        data = joined.encode()
        if len(data) > len(joined):  # from characters to bytes
            points = _code_points(joined)
            width = (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            wider = np.cumsum(width, dtype=np.int64) - width
            starts = starts + wider[starts]
        cuts = starts.tolist()
        pieces = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        ids = list(map(self.cache.get, pieces))
        if new := {p for p, i in zip(pieces, ids) if i is None}:
            self._remember(new)
            ids = list(map(self.cache.__getitem__, pieces))
        out, first = [], 0
        for stop in last.tolist():
            out.append((b"".join(ids[first:stop]), starts[first:stop] - starts[first]))
            first = stop + 1
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column, and that column's name.

    Its fields: ``n_tokens``; ``ids`` and ``offsets``, the token ids and the
    byte positions at which pieces start, both as little-endian unsigned
    32-bit integers.  ``vocabulary`` is the path of a ``.tiktoken`` file that
    the process calling this function can read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))

    def run(texts: pa.Array) -> list[pa.Array]:
        found = sent.value.encode([t or "" for t in texts.to_pylist()])
        ids, offsets = pa.array([i for i, _ in found], pa.binary()), pa.array([o for _, o in found], pa.binary())
        return [pa.array([len(i) // 4 for i, _ in found], pa.int64()), ids, offsets]

    name = free_name(docs, "encoded")
    return annotate(docs, text, name, ENCODED, run), name


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column holding only ``n_tokens``, and that column's name."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([len(ids) // 4 for ids, _ in sent.value.encode([t or "" for t in texts.to_pylist()])], pa.int64())]

    name = free_name(docs, "counted")
    return annotate(docs, text, name, T.StructType(ENCODED.fields[:1]), run), name


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids") -> tuple[DataFrame, str]:
    """``docs`` with a struct column holding ``bytes``, the text that column ``ids`` encodes, and that column's name."""
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))

    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array([sent.value.decode(i or b"") for i in column.to_pylist()], pa.binary())]

    name = free_name(docs, "decoded")
    return annotate(docs, ids, name, DECODED, run), name
