"""Token, fingerprint, passage, line and language operators against plain versions of the same rules."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

from snapfold.llm import bpe, decontamination, language_id, line_dedup, simhash

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "'", "\0", "a\0b", "don't  we'll\n\n x's", "é中🙂 ٣4", "word " * 3000, "x" * 5000, "A b c", "a b C"]
SCHEMA = "doc_id long, text string, found string, n_tokens int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def random_text(draw, parts, most):
    return "".join(draw.choice(parts) for _ in range(draw.randint(0, most)))


def test_pieces_are_those_of_the_pattern():
    draw = random.Random(1)
    for _ in range(20_000):
        text = random_text(draw, ["'", "s", "t", "re", "l", " ", " ", "\n", "1", "é", "!", " ", "中"], 9)
        assert bpe.piece_starts(text).tolist() == [m.start() for m in regex.finditer(PATTERN, text)], text


def test_tokens_equal_the_tokenizer_library_and_decode(spark, vocabulary, monkeypatch):
    own = bpe.Vocabulary.read(vocabulary)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    encoded, found = bpe.encode(frame(spark, ODD_TEXTS), vocabulary)
    assert found != "found"
    decoded, text = bpe.decode(encoded.select("doc_id", "found", f"{found}.ids"), vocabulary)
    rows = {r.doc_id: r for r in decoded.collect()}
    for i, t in enumerate(ODD_TEXTS):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library.encode_ordinary(t or "")
        assert bytes(rows[i][text].bytes) == (t or "").encode() and rows[i].found == "kept"
    whole = own.encode(["it's  a long  text, isn't it? " * 5])
    monkeypatch.setattr(bpe, "PART_CHARS", 10)
    assert own.encode(["it's  a long  text, isn't it? " * 5]) == whole


def groups(nodes, linked):
    """The smallest node that each one reaches over the links."""
    label = {n: n for n in nodes}

    def top(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in linked:
        a, b = top(a), top(b)
        label[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("together", [3, 200_000])
def test_fingerprints_link_at_four_bits(spark, together):
    draw = random.Random(2)
    base = [[draw.choice(["sun", "Moon", "star", "é", "sky"]) + str(draw.randint(0, 99)) for _ in range(120)] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[draw.randrange(120)] = "other"
            texts.append(" ".join(copy))

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = groups(range(len(texts)), linked)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts), most_together=together).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert sorted(r.doc_id for r in simhash.keep_one(frame(spark, texts)).collect()) == sorted(set(expected.values()))


def test_segments_two_bits_apart_share_a_codeword():
    every = np.arange(1 << 11)  # one segment for each syndrome
    own, n = simhash.codewords(every)
    for a in range(23):
        for b in range(a, 23):
            other, m = simhash.codewords(every ^ (1 << a | 1 << b))
            shared = [(i < n) & (j < m) & (own[:, i] == other[:, j]) for i in range(own.shape[1]) for j in range(other.shape[1])]
            assert np.any(shared, 0).all()


@pytest.mark.parametrize("at_once", [5, 1_000_000])
def test_benchmark_passages(spark, at_once):
    draw = random.Random(3)

    def pick(n):
        return " ".join(draw.choice("abcdefgh") + str(draw.randint(0, 9)) for _ in range(n))

    items = [(1, pick(30)), (2, pick(12)), (3, "Short, one!"), (None, pick(11)), (5, None), (6, "..."), (7, "Short one")]
    texts = [*ODD_TEXTS, items[0][1].upper(), "x " + items[1][1] + " y", "a short ONE", items[3][1], " ".join(items[0][1].split()[3:12])]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked, found = decontamination.find_passages(frame(spark, texts), benchmark, windows_at_once=at_once)
    got = {r.doc_id: r[found] for r in marked.collect()}
    for i, text in enumerate(texts):
        own, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(names - {None}))
    none = decontamination.decontaminate(frame(spark, texts), benchmark.limit(0))
    assert none.count() == len(texts) and none.columns == ["doc_id", "text", "found", "n_tokens"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def changed(draw, line, edits):
    line = list(line)
    for _ in range(edits):
        at = draw.randrange(len(line))
        line[at : at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(b"abc")]])
    return bytes(line)


def test_lines_two_edits_apart_meet_and_are_told_from_others():
    draw = random.Random(4)
    lines = [bytes(draw.choice(b"abc") for _ in range(draw.randint(8, 50))) for _ in range(1500)]
    others = [changed(draw, line, draw.randint(0, 4)) for line in lines]
    near = [distance(a, b) <= 2 for a, b in zip(lines, others)]
    headed = [np.array(line_dedup.with_heads(own) + [None], object)[:-1] for own in (lines, others)]
    assert line_dedup.near_lines(*headed).tolist() == near
    keys = [set(zip(*(x.tolist() for x in line_dedup.line_keys(own)))) for own in (lines, others)]
    assert {i for _, i in keys[0] & keys[1]} >= {i for i, n in enumerate(near) if n}


def test_lines_of_frequent_keys_meet_in_any_number_of_parts(monkeypatch):
    monkeypatch.setattr(line_dedup, "_FREQUENT", 5)
    draw = np.random.default_rng(1)
    keys, nodes = draw.integers(0, 40, 600).astype(np.uint64), draw.integers(0, 90, 600).astype(np.uint64)
    keys[::3] = 7  # a third of all rows
    packs = [(k // 300, keys[k : k + 20].tobytes(), nodes[k : k + 20].tobytes()) for k in range(0, 600, 20)]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*packs)], ["block", "keys", "nodes"])
    for most in (30, 1000):
        met = [set(zip(b.column(0).to_pylist(), b.column(1).to_pylist())) for b in line_dedup._meetings(iter([batch]), most)]
        met = set().union(*met)
        for half in (slice(0, 300), slice(300, 600)):
            for key in range(40):
                own = set(nodes[half][keys[half] == key].tolist())
                assert len(own) < 2 or any(own <= {n for k, n in met if k == lead} for lead in own)


def test_repeated_lines_go_and_the_first_stays(spark):
    line = "this line is long enough to count"
    texts = [None, "", f"{line}\nshort\nown words of document two", f"short\n{line}!", f"{line[:-1]}\nshort", "another line, quite unlike", line + "\n" + line]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: None, 1: "", 2: texts[2], 3: "short", 4: "short", 5: texts[5], 6: ""}


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    draw = random.Random(9)
    lines = ["".join(draw.choices("ab  \té中文ü。\r😀", k=draw.randint(0, 40))).encode() for _ in range(2000)]
    words = [line_dedup._WORD.findall(line) for line in lines]
    hashes, n = line_dedup._word_hashes(lines)
    assert n.tolist() == [len(own) for own in words]
    pairs = set(zip(hashes.tolist(), (word for own in words for word in own)))
    assert len(pairs) == len({h for h, _ in pairs}) == len({word for _, word in pairs})
    monkeypatch.setattr(line_dedup, "_BLOCK", 50)
    assert (line_dedup._word_hashes(lines)[0] == hashes).all()


def test_long_lines_may_differ_by_a_tenth_of_their_words(spark):
    draw = random.Random(6)
    names = [f"w{i}" for i in range(300)]
    pairs = []
    for _ in range(400):
        line = [draw.choice(names) for _ in range(draw.choice([draw.randint(10, 80), draw.randint(300, 400)]))]
        other = list(line)
        for _ in range(draw.randint(1, len(line) // 6 + 2)):
            at = draw.randrange(len(other))
            other[at : at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(names) + "changed"]])
        pairs.append((line, other))
    near = [distance(a, b) <= min(len(a), len(b)) // 10 for a, b in pairs]
    lines, others = (np.array([" ".join(p[k]).encode() for p in pairs], object) for k in (0, 1))
    assert 50 < sum(near) < 350
    assert line_dedup.near_lines(*(np.array(line_dedup.with_heads(own), object) for own in (lines.tolist(), others.tolist()))).tolist() == near
    keys = [[set(line_dedup.word_keys(*line_dedup._word_hashes([x]))[0].tolist()) for x in own] for own in (lines, others)]
    assert all(a & b for a, b, n in zip(*keys, near) if n)

    line = " ".join(names[:50])
    texts = [line, line.replace("w7 ", "another ").replace("w30 ", "word "), "这是一行足够长的文字", "这是一行足够长的好文字", " ".join(names[25:75])]
    got = [r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "", texts[2], "", texts[4]]


def test_most_long_lines_are_told_without_a_table_of_distances(monkeypatch):
    draw = random.Random(3)
    names = [f"w{i}" for i in range(2000)]
    lines = [draw.choices(names, k=n) for n in (60, 200, 400, 900) for _ in range(20)]
    near = [[*line[:20], *line[23:-9], "other", *line[-8:]] for line in lines]
    unlike = [draw.choices(names, k=len(line)) for line in lines]
    heads = lambda own: line_dedup.with_heads([" ".join(line).encode() for line in own])
    monkeypatch.setattr(line_dedup, "distance", None)
    monkeypatch.setattr(line_dedup, "_within_words", lambda x, y, limit: 1 / (len(x) == 0))
    assert line_dedup.near_lines(heads(lines * 2), heads(near + unlike)).tolist() == [True] * 80 + [False] * 80
    assert line_dedup.near_lines(heads(near), heads(lines)).all()


def test_whole_documents_as_by_comparing_all_lines(spark):
    draw = random.Random(8)
    names = [f"n{i}" for i in range(40)]
    kinds = [" ".join(draw.choices(names, k=n)) for n in (5, 9, 12, 19, 21, 33, 45, 61, 75, 90, 130, 250)]
    kinds += ["", "short", "no blanks: 这是一行足够长的文字"]

    def line():
        words = draw.choice(kinds).split(" ")
        for _ in range(draw.choice([0, 0, 1, 1, 2, 4, len(words) // 10])):
            at = draw.randrange(len(words) + 1)
            words[at : at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(names)]])
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(draw.randint(0, 6))) for _ in range(60)]
    seen, stay, want = {}, [], []
    for text in texts:
        kept = []
        for own in text.split("\n"):
            goes = own in seen
            if len(own.encode()) >= line_dedup.LEAST_BYTES and not goes:
                words = line_dedup._WORD.findall(own.encode())
                goes = seen[own] = any(
                    distance(own, other) <= 2 or min(len(words), len(w)) >= 10 and distance(words, w) <= min(len(words), len(w)) // 10 for other, w in stay
                )
                if not goes:
                    stay.append((own, words))
            if not goes:
                kept.append(own)
        want.append("\n".join(kept))
    docs = frame(spark, texts).withColumn("gone", F.lit("other"))
    found = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == want and len("".join(want)) < 0.5 * len("".join(texts)) and found[0].gone == "other"
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_goes_only_if_near_one_that_stays(spark):
    texts = [f"a numbered line of a table {n}" for n in ("0000", "0011", "1111", "1122", "2222", "2223")]
    got = [r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "", texts[2], "", texts[4], ""]


def test_languages_of_texts_not_learnt_from(spark):
    draw = random.Random(5)
    parts = {"aa": ["ba", "du", "ki", " "], "bb": ["st", "rö", "en", " "], "cc": ["ло", "ма", " "]}
    rows = [(lang, random_text(draw, own, 60) + own[0]) for lang, own in parts.items() for _ in range(60)]
    labelled = spark.createDataFrame([*rows, (None, "no label"), ("aa", None)], "lang string, text string")
    models = language_id.learn(labelled)
    tests = [(lang, random_text(draw, own, 40) + own[1]) for lang, own in parts.items() for _ in range(30)]
    told, found = language_id.identify(frame(spark, [t for _, t in tests] + [None, "", "123 ...", "qxzwvq jjqqx zzxxq"]), models)
    got = {r.doc_id: r[found] for r in told.collect()}
    wrong = [(text, got[i]) for i, (lang, text) in enumerate(tests) if got[i].lang != lang or got[i].rejected or not 0 <= got[i].score <= 1]
    assert not wrong
    assert all(got[len(tests) + i].lang == "und" and got[len(tests) + i].score == 0 for i in range(3))
    assert all(got[len(tests) + i].rejected for i in range(4))
    # The probabilities of all characters after any two add up to one, but for those never met.
    model = models.models[0]
    known = np.unique(np.concatenate([m.levels[2][0] for m in models.models]))
    total = np.exp2(-model.bits(np.int64(ord("b")) << 42 | np.int64(ord("a")) << 21 | known)).sum()
    assert 0.99 < total <= 1
    nothing, found = language_id.identify(frame(spark, ["text"]), language_id.learn(labelled.limit(0)))
    assert nothing.select(F.col(found)["lang"]).first()[0] == "und"


def test_a_large_language_leaves_room_for_a_small_one(spark, monkeypatch):
    draw = random.Random(9)
    large = [("aa", "".join(chr(0x4E00 + draw.randrange(2_000)) for _ in range(80))) for _ in range(400)]
    labelled = spark.createDataFrame([*large, ("fr", "un petit texte en une langue rare")], "lang string, text string")
    tests = frame(spark, ["une langue", large[0][1], "un texte"])
    told = []
    for most in (language_id.MOST_GRAMS, 100):
        monkeypatch.setattr(language_id, "MOST_GRAMS", most)
        found, name = language_id.identify(tests, language_id.learn(labelled))
        told.append([r[name].lang for r in found.orderBy("doc_id").collect()])
    assert told == [["fr", "aa", "fr"]] * 2


def test_each_language_has_its_own_limit(spark):
    draw = random.Random(7)
    few = [("aa", random_text(draw, ["ba", "ab", " "], 60) + "ba") for _ in range(2_100)]
    many = [("zz", "".join(chr(0x4E00 + draw.randrange(40)) for _ in range(200))) for _ in range(300)]
    models = language_id.learn(spark.createDataFrame([*few, *many], "lang string, text string").coalesce(1))
    assert models.most_bits[0] < 4 < 7 < models.most_bits[1]
    told, found = language_id.identify(frame(spark, [text for _, text in many]), models)
    assert told.filter(F.col(found)["rejected"]).count() == 0
