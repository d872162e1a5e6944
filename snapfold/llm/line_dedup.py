"""Remove lines that already stood in the corpus, equal or with little changed.

Two lines are near if two character edits turn one into the other, or word edits
for up to a tenth of the shorter one's words: a long line may have more changed.
In scripts that put no spaces between words each character counts as a word.

Equal lines meet by a 64-bit hash.  Near lines meet by segments: cut into one
more than the edits allowed, the shorter line has a segment that stands whole in
the other.  For character edits a line is entered under its own three segments
and looks for those of lines up to two characters shorter at the few places where
they can stand.  For word edits the segments of a long line can stand almost
anywhere.  There each stretch of a segment's length is entered under the least
hash of the runs of words in it: neighbouring stretches mostly share it, and equal
ones always do.  Lines meet under these keys only if their lengths are close.
Neither way misses a near pair.  From ``CHARACTERS_BELOW`` words on two character
edits are within the word edits, so the second way is enough.

Most lines that meet are not near.  A map of 256 bits of a line's words rules
these out, as each edit changes few words, and in long lines so does how often
words occur.  Most near lines differ by replaced words and one inserted or deleted
run; only what is left is told by edit distance.

Near lines are linked, and linked ones brought together in the order in which
they first stood.  There a line goes only if it is near an earlier line that
stays.  Lines under ``LEAST_BYTES`` bytes are never removed.

Defined results: documents stay, also when no line of theirs is left; a NULL
text stays NULL, and documents with a NULL id are left as they are.  Rows that
share an id are one document whose lines are counted by place.  All columns
keep their names and values but for the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from snapfold.llm.batches import free_name, slices, text_bytes
from snapfold.llm.crowds import Near, find_links
from snapfold.operators.components import connected_components
from snapfold.sources.spool import Spool

MOST_EDITS = 2  # characters
WORDS_AN_EDIT = 10
LEAST_BYTES = 20
MOST_TOGETHER = 20_000
SIFT_BITS = 24
BLOCK_BYTES = 8 << 20  # of text whose keys are brought together, on average
MOST_HELD = 4_000_000  # keys of a block
_FREQUENT = 1_000  # lines that have a key
_PACKED = 1_000_000  # keys
_CELLS = 2_000_000
_WORD = re.compile(rb"[\xe0-\xff][\x80-\xbf]*|[^\s\xe0-\xff]+")  # characters of three bytes or more stand alone
_GAP = re.compile(rb"\s")
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_BLOCK = 1 << 17  # bytes whose words are hashed together
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Lines from one of these numbers of words up to the next meet each other.
_SIZES = WORDS_AN_EDIT * np.array([1, 2, 3, *(n << i for i in range(1, 40) for n in (2, 3))], np.int64)
#: Words of the shortest segment in the lines of each size (the last holds for all longer ones), and of the runs hashed in it.
_SEGMENT, _RUN = (5, 6, 7, 8), (4, 4, 5, 5)
CHARACTERS_BELOW = 70
_WORDS_A_CHARACTER = 3  # that one character edit can change: a letter in a word may become a character that stands alone
_HEAD = 40  # bytes of a line's map and its numbers of words and characters
_BAND = 31  # most word edits whose band of diagonals fits 64 bits
_FEW = 12  # pairs that are told sooner one by one
_BINS = 256


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = int(_MIX[0])
    out = np.empty((2, size), np.uint64)
    for row, factor in zip(out, (base, pow(base, -1, 1 << 64))):
        row[0], row[1:] = 1, factor
        np.multiply.accumulate(row, out=row)
    return tuple(out)


def _running_sums(own: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of the bytes before each place, each times a power of its own."""
    sums = np.zeros(len(own) + 1, np.uint64)
    terms = own + np.uint64(1)
    terms *= powers[: len(own)]
    np.cumsum(terms, out=sums[1:])
    return sums


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text that ends in a space starts, and its hash, taken from running sums over the bytes."""
    own = np.frombuffer(text, np.uint8)
    space = _SPACE[own]
    before = np.append(True, space[:-1])
    begins = before & ~space
    wide = own >= 0xE0
    if wide.any():
        lead = np.maximum.accumulate(np.where(own & 0xC0 != 0x80, np.arange(len(own)), 0))
        inside = wide[lead]
        begins = wide | (~inside & ~space & (before | np.append(False, inside[:-1])))
    cuts = np.flatnonzero(begins | space)
    first = np.flatnonzero(begins[cuts[:-1]])
    start, end = cuts[first], cuts[first + 1]
    powers, inverse = _powers(1 << len(own).bit_length())
    sums = _running_sums(own, powers)
    hashes = (sums[end] - sums[start]) * inverse[start]
    for mix in _MIX[1:3]:
        hashes = (hashes ^ hashes >> np.uint64(32)) * mix
    return start, hashes ^ hashes >> np.uint64(29)


def _word_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all lines in a row, and how many each line has."""
    text, at, found = b"\n".join([*lines, b""]), 0, [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    while at < len(text):
        cut = _GAP.search(text, min(at + _BLOCK, len(text) - 1)).end()
        start, hashes = _hash_words(text[at:cut])
        found.append((start + at, hashes))
        at = cut
    start, hashes = map(np.concatenate, zip(*found))
    ends = np.cumsum(np.fromiter((len(line) + 1 for line in lines), np.int64, len(lines)))
    return hashes, np.diff(np.searchsorted(start, ends), prepend=0)


def line_keys(lines: list[bytes], edits: int = MOST_EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the position of the line that each is for: lines at most ``edits`` characters apart have one in common."""
    found, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    while at < len(lines):
        # Running sums over some lines at a time, or over a single long one.
        end, held = at + 1, len(lines[at])
        while end < len(lines) and held + len(lines[end]) <= _BLOCK:
            held, end = held + len(lines[end]), end + 1
        keys, owner = _segment_keys(lines[at:end], edits)
        found.append((keys, owner + at))
        at = end
    return tuple(map(np.concatenate, zip(*found)))


def _segment_keys(lines: list[bytes], edits: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(b"".join(lines), np.uint8)
    powers, inverse = _powers(1 << len(own).bit_length())
    sums = _running_sums(own, powers)
    cuts = np.append(np.flatnonzero(own & 0xC0 != 0x80), len(own))  # where characters start
    ends = np.searchsorted(cuts, np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines))))
    size = np.diff(ends, prepend=0)
    begin, keys, owners = ends - size, [], []
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(edits + 1):
            start, end = length * i // (edits + 1), length * (i + 1) // (edits + 1)
            # A segment with i others before it moves by i edits at most, and as many as are left after it.
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                line = np.flatnonzero((length >= 0) & (start + moved >= 0) & (end + moved <= size))
                a, b = (cuts[(begin + x + moved)[line]] for x in (start, end))
                key = (sums[b] - sums[a]) * inverse[a] ^ (length[line] * (edits + 1) + i).astype(np.uint64) * _MIX[3]
                key = (key ^ key >> np.uint64(32)) * _MIX[1]
                keys.append(key ^ key >> np.uint64(29))
                owners.append(line)
    return np.concatenate(keys), np.concatenate(owners)


def word_keys(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the position of the line that each is for: lines near by their words have one in common."""
    size = np.searchsorted(_SIZES, n, "right") - 1
    # The shorter of two near lines sets the size; it may be the one below.
    below = np.where(size > 0, _SIZES[size] - 1, 0)
    also = (size > 0) & (n - below <= below // WORDS_AN_EDIT)
    start, found = np.cumsum(n) - n, []
    for i, (segment, run) in enumerate(zip(_SEGMENT, _RUN)):
        last = i == len(_SEGMENT) - 1
        for own, sizes in (((size >= i) if last else (size == i), size), (also & ((size > i) if last else (size == i + 1)), size - 1)):
            at = np.flatnonzero(own)
            if len(at):
                keys, line = _least_runs(hashes, start[at], n[at], segment, run)
                found.append(((keys ^ sizes[at[line]].astype(np.uint64)) * _MIX[2], at[line]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _least_runs(hashes: np.ndarray, start: np.ndarray, n: np.ndarray, segment: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of ``run`` words in each stretch of ``segment`` words, once for neighbours that share it, and its line."""
    first = np.cumsum(n) - n
    own = hashes[np.arange(n.sum()) + np.repeat(start - first, n)]
    own = np.append(own, np.zeros(segment, np.uint64))
    runs = np.zeros(len(own) - run + 1, np.uint64)
    for k in range(run):
        runs = (runs ^ own[k : k + len(runs)]) * _MIX[k % 2]
        runs ^= runs >> np.uint64(29)
    total, stretches = len(own) - segment, segment - run + 1
    least = runs[:total]
    for k in range(1, stretches):
        least = np.minimum(least, runs[k : k + total])
    line = np.repeat(np.arange(len(n)), n)
    whole = np.arange(total) - first[line] <= n[line] - segment
    new = np.append(True, (least[1:] != least[:-1]) | (line[1:] != line[:-1]))
    at = np.flatnonzero(whole & new)
    return least[at], line[at]


def with_heads(lines: list[bytes]) -> list[bytes]:
    """What lines are compared by: a map of the words, their number and that of characters, a code for each word, and short lines' text."""
    hashes, n = _word_hashes(lines)
    bits = np.zeros((len(lines), 256), bool)
    bits[np.repeat(np.arange(len(lines)), n), (hashes >> np.uint64(50) & np.uint64(255)).astype(int)] = True
    characters = np.fromiter((len(line.decode()) for line in lines), np.int64, len(lines))
    heads = np.concatenate([np.packbits(bits, 1), np.stack([n, characters], 1).astype(np.int32).view(np.uint8)], 1).tobytes()
    codes, ends = (hashes & np.uint64(0x7FFFFFFF)).astype(np.int32).tobytes(), (4 * np.cumsum(n)).tolist()
    return [
        heads[i * _HEAD : (i + 1) * _HEAD] + codes[end - 4 * m : end] + (line if m < CHARACTERS_BELOW else b"")
        for i, (line, end, m) in enumerate(zip(lines, ends, n.tolist()))
    ]


def _codes(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.int32, int.from_bytes(value[32:36], "little"), _HEAD)


def _text(value: bytes) -> bytes:
    return value[_HEAD + 4 * int.from_bytes(value[32:36], "little") :]


def distance(a: Sequence, b: Sequence) -> int:
    """Edit distance; the bits of ``up`` and ``down`` say where a column of the table rises and falls."""
    if not a:
        return len(b)
    places: dict = defaultdict(int)
    for i, x in enumerate(a):
        places[x] |= 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, out = full, 0, len(a)
    for y in b:
        same = places.get(y, 0)
        level = ((same & up) + up ^ up) | same
        right_up, right_down = down | ~(level | up), up & level
        out += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(same | down | right_up)) & full, right_up & (same | down) & full
    return out


def _without_equal_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    for _ in range(2):
        n = min(len(a), len(b))
        unlike = np.flatnonzero(a[:n] != b[:n])
        n = unlike[0] if len(unlike) else n
        a, b = a[n:][::-1], b[n:][::-1]
    return a.tolist(), b.tolist()


def _pieces(codes: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The codes of ``n`` words from each ``start``, in a row."""
    return codes[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)]


def _within_words(x: list[np.ndarray], y: list[np.ndarray], limit: np.ndarray) -> np.ndarray:
    """Which pairs of lines are at most ``limit`` words apart; their lengths must not differ by more.

    Only a band of diagonals of the table of edit distances is made.  Bit ``d`` stands for the diagonal ``d - most`` of the table.  ``up`` and ``down``
    say where a column rises and falls from one row to the next, ``level`` where a
    cell costs no more than the one before it on its diagonal.
    """
    if len(x) < _FEW:
        return np.array([distance(*_without_equal_ends(a, b)) <= most for a, b, most in zip(x, y, limit.tolist())], bool)
    nx, ny = (np.fromiter(map(len, own), np.int64, len(own)) for own in (x, y))
    width, most = int(ny.max()), int(limit.max())
    a, b = np.full((len(x), width + 2 * most), -1, np.int32), np.full((len(y), width), -2, np.int32)
    a[:, most:][np.arange(width + most) < nx[:, None]] = np.concatenate(x)
    b[np.arange(width) < ny[:, None]] = np.concatenate(y)
    a, b = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    same = np.zeros(b.shape, np.uint64)
    for d in range(2 * most + 1):
        same |= (a[d : d + width] == b).astype(np.uint64) << np.uint64(d)
    one, goal = np.uint64(1), (nx - ny + most).astype(np.uint64)
    inside = np.arange(width)[:, None] < ny
    up, down = np.full(len(x), (1 << 64) - (1 << most), np.uint64), np.zeros(len(x), np.uint64)
    cost = np.maximum(nx - ny, 0)
    for column, match in enumerate(same):
        level = ((match & up) + up ^ up) | match | down
        right_up, right_down = down | ~(level | up), level & up
        cost += (level >> goal & one == 0) & inside[column]
        if column % 16 == 0 and (cost > limit).all():  # costs never fall along a diagonal
            break
        level >>= one
        up, down = right_down | ~(level | right_up), level & right_up
    return cost <= limit


def _replaced(codes: np.ndarray, x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray) -> np.ndarray:
    """The fewest edits that turn each line x into the shorter line y by one deleted run and replaced words."""
    own, start = _pieces(codes, y, ny), np.cumsum(ny) - ny
    before, after = (_pieces(codes, at, ny) != own for at in (x, x + nx - ny))
    steps = np.cumsum(before.astype(np.int8) - after.astype(np.int8), dtype=np.int64)
    least = np.minimum.reduceat(steps, start) - np.append(0, steps)[start]
    return np.minimum(least, 0) + np.add.reduceat(after, start, dtype=np.int64) + nx - ny


def _unlike(codes: np.ndarray, x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray) -> np.ndarray:
    """No more than the edits between lines: how often words, dealt into ``_BINS`` bins, occur in one line only."""
    bins = [
        np.bincount(np.repeat(np.arange(len(n)) * _BINS, n) + (_pieces(codes, at, n) & _BINS - 1), minlength=len(n) * _BINS)
        for at, n in ((x, nx), (y, ny))
    ]
    return np.maximum(bins[0] - bins[1], 0).reshape(-1, _BINS).sum(1)


def _near_by_words(codes: np.ndarray, x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray) -> np.ndarray:
    """Which pairs of lines, given by where their codes start and how many they are, have up to a tenth of the words changed.

    Replaced words and one inserted or deleted run explain most near pairs, and the words alone rule out most others.
    """
    longer = nx >= ny
    x, nx, y, ny = np.where(longer, x, y), np.maximum(nx, ny), np.where(longer, y, x), np.minimum(nx, ny)
    most, out, left = ny // WORDS_AN_EDIT, np.zeros(len(x), bool), [np.zeros(0, np.int64)]
    for own in np.split(np.arange(len(x)), np.flatnonzero(np.diff(np.cumsum(nx + _BINS) // _CELLS)) + 1):
        if len(own):
            out[own] = _replaced(codes, x[own], nx[own], y[own], ny[own]) <= most[own]
            own = own[~out[own]]
            left.append(own[_unlike(codes, x[own], nx[own], y[own], ny[own]) <= most[own]])
    order = np.concatenate(left)
    order = order[np.argsort(most[order], kind="stable")]
    pieces = lambda start, n, own: [codes[a : a + k] for a, k in zip(start[own].tolist(), n[own].tolist())]
    for own in order[most[order] > _BAND]:
        out[own] = distance(*_without_equal_ends(codes[x[own] : x[own] + nx[own]], codes[y[own] : y[own] + ny[own]])) <= most[own]
    order = order[most[order] <= _BAND]
    while len(order):
        # Pairs of like length together, as the longest sets the width of the band.
        top = int(most[order[-1]])
        start = max(np.searchsorted(most[order], top * 3 // 4), len(order) - 1 - _CELLS // (WORDS_AN_EDIT * (top + 2)), 0)
        order, own = order[:start], order[start:]
        out[own] = _within_words(pieces(x, nx, own), pieces(y, ny, own), most[own])
    return out


def comparer(lines: np.ndarray, edits: int = MOST_EDITS) -> Near:
    """Tells which of the lines (with heads) are near others of them, with ``edits`` characters changed or by words."""
    heads = np.frombuffer(b"".join([line[:_HEAD] for line in lines]), np.uint8).reshape(-1, _HEAD)
    maps, (words, characters) = heads[:, :32].copy().view(np.uint64), np.ascontiguousarray(heads[:, 32:]).view(np.int32).T.astype(np.int64)
    codes = np.frombuffer(b"".join([line[_HEAD : _HEAD + 4 * n] for line, n in zip(lines, words.tolist())]), np.int32)
    begin = np.cumsum(words) - words

    def near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), bool)
        n, m = words[x], words[y]
        most = np.minimum(n, m) // WORDS_AN_EDIT
        by_characters = (np.abs(characters[x] - characters[y]) <= edits) & (np.maximum(n, m) < CHARACTERS_BELOW)
        by_words = (most > 0) & (np.abs(n - m) <= most)
        own = np.flatnonzero(by_characters | by_words)
        if not len(own):
            return out
        a, b = maps[x[own]], maps[y[own]]
        unlike = np.maximum(np.bitwise_count(a & ~b).sum(1), np.bitwise_count(b & ~a).sum(1)).astype(int)
        at = own[by_words[own] & (unlike <= most[own])]
        if len(at):
            out[at] = _near_by_words(codes, begin[x[at]], n[at], begin[y[at]], m[at])
        order = own[by_characters[own] & (unlike <= edits * _WORDS_A_CHARACTER) & ~out[own]]
        order = order[np.argsort(characters[y[order]], kind="stable")]
        while len(order):
            k = max(1, min(len(order), _CELLS // (int(characters[y[order[-1]]]) + edits + 1)))
            at, order = order[-k:], order[:-k]
            texts = [np.array([_text(lines[i]).decode() for i in side[at]] + [None], object)[:-1] for side in (x, y)]
            out[at] = _within(texts[0], characters[x[at]], texts[1], characters[y[at]], edits)
        return out

    return near


def near_lines(lines: Sequence[bytes], others: Sequence[bytes], edits: int = MOST_EDITS) -> np.ndarray:
    """Which of the lines (with heads) are near their counterpart."""
    at = np.arange(len(lines))
    return comparer([*lines, *others], edits)(at, at + len(lines))


def _matrix(lines: np.ndarray, width: int, before: int, filler: int) -> np.ndarray:
    """The characters of each line as a row, after ``before`` fillers and with more of them behind."""
    own = "".join(line.ljust(width, "\0") for line in lines).encode("utf-32-le")
    own = np.frombuffer(own, np.int32).reshape(len(lines), width)
    out = np.full((len(lines), before + width), filler, np.int32)
    out[:, before:] = own
    out[:, before:][np.arange(width) >= np.fromiter(map(len, lines), np.int64, len(lines))[:, None]] = filler
    return out


def _within(x: np.ndarray, nx: np.ndarray, y: np.ndarray, ny: np.ndarray, edits: int) -> np.ndarray:
    """Edit distance of at most ``edits``, for pairs of lines that differ in length by no more.

    ``reach[e]`` holds a bit for each diagonal of the band: whether the cell in
    the present column can be reached with ``e`` edits.
    """
    width, band = int(max(nx.max(), ny.max())) + edits, 2 * edits + 1
    x, y = _matrix(x, width + edits, edits, -1), _matrix(y, width, 0, -2)
    same = np.zeros(y.shape, np.uint16)
    for d in range(band):
        same |= (x[:, d : d + width] == y).astype(np.uint16) << d
    straight = (same >> edits & 1).astype(bool)
    column = int(np.where(straight.all(1), ny, straight.argmin(1)).min())
    full = (1 << band) - 1
    reach = [np.full(len(x), sum(1 << d for d in range(band) if abs(d - edits) <= e), np.uint16) for e in range(edits + 1)]
    out = np.zeros(len(x), bool)
    goal = (nx - ny + edits).astype(np.uint16)
    last, ends = int(ny.max()), set(ny.tolist())
    while True:
        if column in ends:
            out |= (ny == column) & (reach[-1] >> goal & 1).astype(bool)
        if column >= last or not reach[-1].any():
            return out
        match, before = same[:, column], reach
        reach = [before[0] & match]
        for e in range(1, edits + 1):
            reach.append((before[e] & match | before[e - 1] | before[e - 1] >> 1 | reach[-1] << 1) & full)
        column += 1


def _lines(text: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Place, bytes and hash of each line that is long enough."""
    for place, line in enumerate(text.split(b"\n")):
        if len(line) >= LEAST_BYTES:
            yield place, line, xxhash.xxh64_intdigest(line)


def _signed(numbers: list[int]) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def _keys_of(lines: list[bytes], hashes: np.ndarray, n: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of lines with ``n`` words each, and the position of the line that each is for."""
    short = np.flatnonzero(n < CHARACTERS_BELOW)
    keys, owner = line_keys([lines[i] for i in short.tolist()], edits)
    more, others = word_keys(hashes, n)
    return np.concatenate([keys, more]), np.concatenate([short[owner], others])


def _emit_keys(batches: Iterator[pa.RecordBatch], edits: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Keys and the lines that have them, packed by block: nearly all keys meet no other line, so they get no rows of their own."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        keys, nodes = map(np.concatenate, zip(*held))
        block = ((keys >> np.uint64(16)) % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
        order = np.argsort(block, kind="stable")
        found, start = np.unique(block[order], return_index=True)
        packs = [[own.tobytes() for own in np.split(x[order], start[1:])] for x in (keys, nodes)]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(pa.array(x, pa.binary()) for x in packs)], ["block", "keys", "nodes"])

    for batch in (part for batch in batches for part in slices(batch, 1)):
        lines = {h: line for text in text_bytes(batch.column(1)) for _, line, h in _lines(text)}
        keys, owner = _keys_of(list(lines.values()), *_word_hashes(list(lines.values())), edits)
        if len(keys):
            held.append((keys, np.array(list(lines), np.uint64)[owner]))
            size += len(keys)
        if size > _PACKED:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _meet(keys: np.ndarray, nodes: np.ndarray, leads: dict[int, int], least: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The least line of each key that ``least`` lines have, with all of them; and the keys and lines left.

    ``leads`` remembers the line chosen for a key, for lines that are still to come.
    """
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    same = keys[1:] == keys[:-1]
    shared = np.append(same, False) | np.append(False, same)
    if leads:
        shared |= np.isin(keys, np.array(list(leads), np.uint64))
    # Nearly all keys have one line; only the others are put in order.
    alone, keys, nodes = [keys[~shared], nodes[~shared]], keys[shared], nodes[shared]
    if not len(keys):
        return [nodes, nodes], alone
    order = np.lexsort([nodes, keys])
    keys, nodes = keys[order], nodes[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
    keys, nodes = keys[new], nodes[new]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size, lead = np.diff(start, append=len(keys)), nodes[start]
    met = size >= least
    if leads:
        for i in np.flatnonzero(np.isin(keys[start], np.array(list(leads), np.uint64))).tolist():
            lead[i], met[i] = leads[int(keys[start[i]])], True
    leads.update(zip(keys[start[met]].tolist(), lead[met].tolist()) if least > 2 else ())
    own = np.repeat(met, size)
    return [np.repeat(lead, size)[own], nodes[own]], [np.concatenate(x) for x in zip(alone, (keys[~own], nodes[~own]))]


def _meetings(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Lines that share a key, from packs in order of their blocks, each under the least line that has the key.

    Where more than ``most`` keys of a block are held, the lines of frequent keys leave at once.
    """
    block, held, size, limit, leads = None, [], 0, most, {}
    out = lambda met: pa.RecordBatch.from_arrays([_signed(x) for x in met], ["key", "node"])
    for batch in batches:
        for i, own in enumerate(batch.column(0).to_pylist()):
            if own != block:
                if held:
                    yield out(_meet(*map(np.concatenate, zip(*held)), leads, 2)[0])
                block, held, size, limit, leads = own, [], 0, most, {}
            held.append([np.frombuffer(batch.column(k)[i].as_buffer(), np.uint64) for k in (1, 2)])
            size += len(held[-1][0])
            if size > limit:
                met, left = _meet(*map(np.concatenate, zip(*held)), leads, _FREQUENT)
                yield out(met)
                held, size = [left], len(left[0])
                limit = max(most, 2 * size)
    if held:
        yield out(_meet(*map(np.concatenate, zip(*held)), leads, 2)[0])


def lines_that_meet(lines: DataFrame, size: int, edits: int = MOST_EDITS, block_bytes: int = BLOCK_BYTES, most: int = MOST_HELD) -> DataFrame:
    """``key`` and ``node`` of lines that share a key with another; lines of one key get one ``key`` here, its least line.

    ``size`` is how many bytes the lines have in all.
    """
    blocks = size // block_bytes + 1
    packs = lines.mapInArrow(lambda b: _emit_keys(b, edits, blocks), "block long, keys binary, nodes binary")
    packs = packs.repartition("block").sortWithinPartitions("block")
    # Near lines have many keys in common, each with some of the others; those with the same least line meet once.
    return packs.mapInArrow(lambda b: _meetings(b, most), "key long, node long").distinct()


def _emit_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in slices(batch, 1)):
        docs, places, nodes, sizes = [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            for place, line, h in _lines(text):
                docs.append(doc)
                places.append(place)
                nodes.append(h)
                sizes.append(len(line))
        arrays = [pa.array(docs, pa.int64()), pa.array(places, pa.int32()), _signed(nodes), pa.array(sizes, pa.int32())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc", "place", "node", "size"])


def _texts_of(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``value`` (what it is compared by) of at least the lines in ``nodes``.

    A map of 2^SIFT_BITS bits says which hashes are wanted, so that few other
    lines leave the tasks, whatever the number of lines.
    """
    low = F.col("node").bitwiseAND((1 << SIFT_BITS) - 1)
    words = nodes.select(F.shiftright(low, 6).alias("word"), F.expr("shiftleft(1L, cast(node & 63 AS int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    wanted = np.zeros(1 << (SIFT_BITS - 6), np.int64)
    wanted[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    sent = lines.sparkSession.sparkContext.broadcast(wanted)

    def run(batches):
        wanted = sent.value
        for batch in (part for batch in batches for part in slices(batch, 1)):
            found = {h: line for text in text_bytes(batch.column(1)) for _, line, h in _lines(text)}
            at = np.array(list(found), np.uint64)
            own = wanted[(at & np.uint64((1 << SIFT_BITS) - 1)) >> np.uint64(6)] >> (at & np.uint64(63)).astype(np.int64) & 1 == 1
            values = with_heads([found[h] for h in at[own].tolist()])
            yield pa.RecordBatch.from_arrays([_signed(at[own]), pa.array(values, pa.binary())], ["node", "value"])

    return lines.mapInArrow(run, "node long, value binary").groupBy("node").agg(F.min("value").alias("value"))


def _near_first(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Whether each line is near the first of those it is linked with."""
    for batch in (part for batch in batches for part in slices(batch, 3)):
        label, node, first, value, lead, lead_value = batch.columns
        near = near_lines(*(c.to_numpy(zero_copy_only=False) for c in (value, lead_value)), edits)
        near &= node.to_numpy() != lead.to_numpy()
        yield pa.RecordBatch.from_arrays([label, node, first, value, pa.array(near)], ["label", "node", "first", "value", "gone"])


def _near_staying(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    """Lines near an earlier one that stays, from linked lines in their order; only those that stay are held."""
    label, stay = None, defaultdict(list)
    for batch in (part for batch in batches for part in slices(batch, 2)):
        gone, values = [], batch.column(2).to_pylist()
        words, keys_of = [_codes(value) for value in values], [set() for _ in values]
        n = np.fromiter(map(len, words), np.int64, len(words))
        for key, i in zip(*(x.tolist() for x in _keys_of([_text(v) for v in values], np.concatenate(words).astype(np.uint64), n, edits))):
            keys_of[i].add(key)
        for own, node, value, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), values, keys_of):
            if own != label:
                label, stay = own, defaultdict(list)
            others = {other for key in keys for other in stay.get(key, ())}
            if others and near_lines([*others], [value] * len(others), edits).any():
                gone.append(node)
            else:
                for key in keys:
                    stay[key].append(value)
        yield pa.RecordBatch.from_arrays([pa.array(gone, pa.int64())], ["node"])


def _near_earlier(members: DataFrame, edits: int, spool: Spool) -> DataFrame:
    """``node`` of every line that is near an earlier one that stays.

    ``members`` has columns label (equal for linked lines), node, first (where it
    first stood) and value.  Most lines are near the first of their label, which
    is told wherever they lie; only the others are put in order.
    """
    lead = members.groupBy("label").agg(F.min(F.struct("first", "node")).alias("lead")).select("label", "lead.node")
    lead = lead.join(members.select("node", "value"), "node").select("label", F.col("node").alias("lead"), F.col("value").alias("lead_value"))
    told = members.join(lead, "label").select("label", "node", "first", "value", "lead", "lead_value")
    told = spool.write(told.mapInArrow(lambda b: _near_first(b, edits), T.StructType([*members.schema.fields, T.StructField("gone", T.BooleanType())])))
    left = told.filter("not gone")
    more = left.groupBy("label").count().filter("count > 1").select("label")
    left = left.join(more, "label").repartition("label").sortWithinPartitions("label", "first", "node")
    late = left.select("label", "node", "value").mapInArrow(lambda b: _near_staying(b, edits), "node long")
    return told.filter("gone").select("node").unionByName(late)


def repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", edits: int = MOST_EDITS) -> DataFrame:
    """``doc``, ``place`` and ``node`` (hash) of every line that a line before it equals or nearly equals."""
    spool = Spool(docs.sparkSession)
    lines = docs.select(F.col(doc).cast("long"), text).filter(F.col(doc).isNotNull())
    places = spool.write(lines.mapInArrow(_emit_places, "doc long, place int, node long, size int"))
    met = spool.write(lines_that_meet(lines, places.agg(F.sum("size")).first()[0] or 0, edits))
    texts = spool.write(_texts_of(lines, met.select("node")))
    links = find_links(met.join(texts, "node"), lambda values: comparer(values, edits), MOST_TOGETHER, spool)
    labels = connected_components(links)
    first = spool.write(places.groupBy("node").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")))
    members = spool.write(labels.join(first, "node").join(texts, "node").select("label", "node", "first", "value"))
    near = _near_earlier(members, edits, spool).withColumn("near", F.lit(True))
    first = first.join(near, "node", "left").filter("n > 1 OR near").select("node", "first", F.coalesce("near", F.lit(False)).alias("near"))
    return places.join(first, "node").filter(F.col("near") | (F.struct("doc", "place") != F.col("first"))).select("doc", "place", "node")


def remove_repeated_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", edits: int = MOST_EDITS) -> DataFrame:
    """``docs`` with the repeated lines taken out of column ``text``."""
    at, columns, name = docs.columns.index(text), docs.columns, free_name(docs, "gone")
    gone = repeated_lines(docs, doc, text, edits).groupBy("doc").agg(F.collect_list(F.struct("place", "node")).alias(name))
    own = docs.select(F.struct(*columns).alias("row"), F.col(doc).cast("long").alias("doc"))
    joined = own.join(gone, "doc", "left").select("row.*", name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch, at)):
            texts = batch.column(at).to_pylist()
            for i, places in enumerate(batch.column(len(columns)).to_pylist()):
                if places and texts[i] is not None:
                    lines = texts[i].encode().split(b"\n")
                    drop = {
                        p["place"] for p in places
                        if p["place"] < len(lines) and xxhash.xxh64_intdigest(lines[p["place"]]) == p["node"] % (1 << 64)
                    }
                    texts[i] = b"\n".join(line for k, line in enumerate(lines) if k not in drop).decode()
            arrays = batch.columns[: len(columns)]
            arrays[at] = pa.array(texts, arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return joined.mapInArrow(run, T.StructType(docs.schema.fields))
