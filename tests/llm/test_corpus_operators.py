"""Search, totals, shards, chat examples and language-model scores against plain versions of the same rules."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapfold.llm import bpe, chat, cover_tree, language_model, recurrent, sharding, token_counts


@pytest.mark.parametrize("block", [7, 100_000])
def test_highest_scores_in_blocks(spark, block):
    draw = random.Random(1)
    rows = [(i, [draw.choice([-1.0, 0.5, 0.25]) for _ in range(4)]) for i in range(60)]
    odd = [(100, None), (110, []), (120, [1.0, None, 0.0, 0.0]), (130, [1.0, math.nan, 0.0, 0.0]), (140, [math.inf] * 4), (150, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else all blocks meet in one partition anyway
    try:
        found = cover_tree.top_k(vectors, F.col("vec_id") % 10 == 0, query_block=block, candidate_block=block).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = set()
    for i, own in rows[::10]:
        scores = [(-sum(int(256 * a) * int(256 * b) for a, b in zip(own, other)), k) for k, other in rows if k != i]
        expected |= {(i, n + 1, k, -s) for n, (s, k) in enumerate(sorted(scores)[:5])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_clustered_vectors_are_not_all_compared():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 2000, (30, 8))
    vectors = np.floor(np.repeat(centres, 300, 0) + draw.normal(0, 10, (9000, 8)))
    ids = np.arange(len(vectors))
    search = cover_tree.Search(vectors[::90], ids[::90], vectors, ids, 5).run()
    assert search.compared < 0.5 * 100 * 9000
    for row, i in enumerate(ids[::90]):
        scores = vectors @ vectors[i]
        assert search.found[row].tolist() == [k for k in np.lexsort([ids, -scores]) if k != i][:5]


def test_ties_among_large_negative_scores():
    """The margin for rounding must widen the bound, whatever its sign."""
    draw = np.random.default_rng(5)
    query = np.full((1, 8), -200.0)
    for _ in range(20):  # groups far apart whose vectors all have the same sum
        vectors = np.repeat([draw.permutation(np.arange(500.0, 1300.0, 100)) for _ in range(6)], 300, 0)
        ids = draw.permutation(len(vectors))
        search = cover_tree.Search(query, np.array([-1]), vectors, ids, 5).run()
        assert search.found[0].tolist() == [0, 1, 2, 3, 4]


def test_totals_follow_signed_changes(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    totals = token_counts.TokenTotals(spark, scratch)
    kind = "struct<source string, lang string, text string>"
    assert totals.totals().count() == 0

    def apply(batch, *changes):
        return totals.apply(batch, spark.createDataFrame(changes, f"before {kind}, after {kind}"), path, "v1")

    a, b, c = ("s", "en", "one two three"), ("s", None, None), ("t", "en", "four")
    assert apply(2, (None, a), (None, a), (None, b), (None, c))
    assert not apply(2, (None, a))
    assert apply(1, (a, ("t", "en", "one two")), (b, None))
    texts = spark.createDataFrame([(1, *c), (2, *b)], "doc_id int, source string, lang string, text string")
    counted = token_counts.count_documents(texts, path).select(F.struct("source", "lang", "n_tokens").alias("before"))
    gone = counted.withColumn("after", F.when(F.col("before.lang") == "none", F.col("before")))
    assert totals.apply(3, gone, path, "v1") and totals.apply(4, gone.select(F.col("after").alias("before"), F.col("before").alias("after")), path, "v1")
    n = {t: len(bpe.Vocabulary.read(path).encode([t])[0][0]) // 4 for t in ("one two three", "one two", "four")}
    got = {(r.source, r.lang, r.tokenizer): (r.docs, r.tokens) for r in totals.totals().collect()}
    assert got == {("s", "en", "v1"): (1, n["one two three"]), ("t", "en", "v1"): (2, n["one two"] + n["four"])}


@pytest.mark.parametrize("rows", [0, 1, 3, 1000])
def test_shards_are_equal_and_keep_every_row(spark, scratch, rows):
    docs = spark.range(rows).select(F.when(F.col("id") > 2, F.lit(1)).alias("doc_id"), F.lit("same text").alias("text"), F.col("id").alias("slot"))
    dealt = sharding.shard(docs, 4, bucket_bytes=5_000)
    found = dealt.select("shard", "slot", F.col("record.slot").alias("own")).collect()
    assert sorted(r.own for r in found) == list(range(rows))
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    if rows == 1000:
        order = [r.own for r in sorted(found, key=lambda r: (r.shard, r.slot))]
        assert abs(np.corrcoef(order, range(rows))[0, 1]) < 0.2
        sharding.write_shards(dealt, f"{scratch}/shards")
        assert spark.read.parquet(f"{scratch}/shards").count() == rows


def test_examples_and_escapes(spark):
    # Made-up turns that quote the template's own marks.
    quoted = ["</s>", "[INST]x[/INST]", r"<\s> <\\/s> [\INST]", "", None, "plain\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(quoted)]
    turns += [(2, 0, "user", "no answer"), (None, None, None, "x"), (3, 0, "assistant", "again"), (3, 0, "assistant", "again")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.read_turns(F.array_join("formatted", "")).alias("turns")).collect()}
    assert read == {
        1: [(r, t or "") for _, _, r, t in turns[:6]], 2: [("user", "no answer")], None: [("", "x")], 3: [("assistant", "again")] * 2
    }
    examples = {(r.conv_id, r.position): r for r in chat.expand_examples(formatted).collect()}
    assert set(examples) == {(1, 1), (1, 3), (1, 5), (3, 0), (3, 1)}
    last = examples[1, 5]
    assert last.text[last.learn_from : last.learn_to] == "plain\n" and last.text.startswith(examples[1, 3].text)


def test_scores_are_probabilities_that_beat_word_counts(spark):
    draw = random.Random(6)
    follow = {w: [f"w{(i * 7 + k) % 40}" for k in (1, 2)] for i, w in enumerate(f"w{i}" for i in range(40))}

    def text():
        words = [f"w{draw.randrange(40)}"]
        for _ in range(60):
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(words).upper()

    texts = [text() for _ in range(900)] + [None, "", "never seen words"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    learns = F.col("doc_id") % 5 != 0
    got = {r.doc_id: r for r in language_model.score_texts(docs, learns).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    held_out = [r for i, r in got.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got.values())


def test_words_stand_between_ascii_white_space():
    texts = [None, "", " \n", " a\x0b\x0cB \x1c\x1d\x85 x\x00 \u00a0\u00c4y \r\t", "".join(map(chr, range(300))), "one"]
    words, n = language_model.split(pa.array(texts))
    plain = [(t or "").encode().lower().split() for t in texts]
    assert n.tolist() == [len(own) for own in plain]
    assert words.to_pylist() == [w for own in plain for w in own]


def test_slopes_of_the_network_match_small_changes():
    draw = np.random.default_rng(3)
    network = recurrent.Recurrent(40, 5, np.ones(40), np.ones(5))
    network.load(network.flat() + draw.normal(0, 0.2, len(network.flat())))
    texts = [draw.integers(0, 45, n) for n in draw.integers(1, 14, 200)]  # some texts follow others in a lane
    steps = []
    network._step = lambda grads, seen, n: steps.append(grads)
    network.train(texts, 0, {})
    assert len(steps) == 1
    for name, slope in steps[0].items():
        start = network.weights[name]
        if name == "input":  # only of the words that were read
            rows, slope = slope
            slope = np.array([slope[rows == i].sum(0) for i in range(len(start))])
        change = (0.005 * np.sign(slope)).astype(np.float32)
        network.weights[name] = start + change
        more = network.score(texts, 0).sum()
        network.weights[name] = start - change
        less = network.score(texts, 0).sum()
        network.weights[name] = start
        assert math.isclose(less - more, 2 * (slope * change).sum(), rel_tol=0.05), name


def test_next_words_share_one():
    words = [f"w{i}".encode() for i in range(1500)]
    part = np.bincount([language_model.rare_class(w) for w in words], minlength=language_model.RARE_CLASSES) * 0
    known = language_model.Words([b"\n", *words], np.arange(1501, 0, -1), 1, 1, part + 3, part + 2)
    network = known.network()
    network.weights["class"] += np.random.default_rng(0).normal(0, 1, network.weights["class"].shape)
    every = np.arange(known.shortlist + language_model.RARE_CLASSES)
    pairs = [np.array([5, t]) for t in every]
    first = network.score([np.array([5])], known.end)[0]
    assert math.isclose(np.exp(network.score(pairs, known.end) - first).sum(), 1, rel_tol=1e-4)
