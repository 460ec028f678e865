"""Spelling variants, conversation prefixes and toxicity on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from candela.llm import gated_network, prefix_trie, spelling, toxicity

DRAW = random.Random(9)


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes b of a."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(spark):
    base = ["".join(DRAW.choice("abcehét") for _ in range(DRAW.randint(4, 9))) for _ in range(60)]
    words = ["middleg"] * 200 + ["middlef"] * 30 + ["middxef"] * 5
    for word in base:
        at, letter = DRAW.randrange(len(word)), DRAW.choice("aeß")
        forms = [word, word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]]
        for form, times in zip(forms, (DRAW.choice((200, 31)), 5, 30, 6)):
            words += [form] * times
    counts = {w: n for w, n in collections.Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: sorted(v for v in counts if one_apart(w, v)) for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = [(w, 1) for w in words] + [(None, 1)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(4))
    assert {tuple(r) for r in got.collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in form)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "It's ÀB-élan 日本 x"), (1, None), (2, ""), (3, "12 _")], "doc_id long, text string")
    assert [r.word for r in spelling.words(docs).collect()] == ["it", "s", "Àb", "élan", "x"]
    assert spelling.spelling_variants(spelling.words(docs.where("false"))).count() == 0


@pytest.mark.parametrize("range_turns", [3, 40, 50_000])
def test_prefix_trie(spark, range_turns):
    # Made-up turns; a third of the conversations are the same one.
    turns = [(c, None if t == 0 and c % 5 else t, DRAW.choice(["user", None]), DRAW.choice(["a b", "", "c", None]), "x")
             for c in range(40) for t in range(DRAW.randint(1, 4))]
    turns += [(c, t, "user", "the same words", "x") for c in range(40, 60) for t in range(3)]
    turns += [turns[-1], (None, 1, "user", "nobody's", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, path string").repartition(5)
    whole = prefix_trie.conversations(table)
    paths = {r.conv_id: tuple((t["key"], t["words"]) for t in r.turns) for r in whole.collect()} | {99: ()}
    whole = whole.union(spark.createDataFrame([(99, [])], whole.schema))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, path in sorted(paths.items()):
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    want = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * n[-1][1] for n in below if n)
        want.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    got = prefix_trie.prefix_trie(whole, range_turns)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert prefix_trie.prefix_trie(whole.where("false"), range_turns).count() == 0


def test_turns_are_ordered_and_counted(spark):
    rows = [(1, 2, "a", "x  y"), (1, None, None, "z"), (1, 1, "", None)]
    found = prefix_trie.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [t["words"] for t in found.turns] == [1, 0, 2]


def test_network_gradients():
    draw = np.random.default_rng(1)
    network = gated_network.GatedNetwork(3, states=4)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    inputs, labels, weights = draw.standard_normal((8, 3)), np.array([1, 0, 1.0]), np.array([1, 2, 1.0])
    places = np.array([[1, 2, 3, 4, 5], [3, 6, 2, 0, 0], [1, 0, 0, 0, 0]])

    def loss():
        logits = network.logits(inputs, places)
        return (weights * (np.log1p(np.exp(logits)) - labels * logits)).sum() / weights.sum()

    for name, found in network.gradients(inputs, places, labels, weights).items():
        values = network.p[name].reshape(-1)
        for i in range(0, len(values), 5):
            value, differences = values[i], []
            for step in (0.01, -0.01):
                values[i] = value + step
                differences.append(loss())
            values[i] = value
            assert abs((differences[0] - differences[1]) / 0.02 - found.reshape(-1)[i]) < 1e-4


def toxic_rows() -> list[tuple]:
    """Made-up prose; toxic texts hold words on made-up insulting stems."""
    stems, letters = ["grumb", "flozz"], "aeiounrstl"
    rows = []
    for i in range(600):
        words = ["".join(DRAW.choice(letters) for _ in range(DRAW.randint(2, 8))) for _ in range(DRAW.choice((20, 60, 400)))]
        toxic = int(i % 3 == 0)
        for _ in range(toxic * (1 + len(words) // 25)):
            words[DRAW.randrange(len(words))] = DRAW.choice(stems) + DRAW.choice(letters) + DRAW.choice(letters)
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_of_texts_never_seen(spark):
    rows = toxic_rows()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, 0.5), (901, "", 0.5), (None, "a b", 0.5)],
                                 "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, 1), (5, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    known = {i: y for i, _, y in rows}
    held_out = [r for r in got if r.held_out and r.doc_id in known]
    assert {r.doc_id for r in held_out} == {i for i in known if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.predicted == known[r.doc_id] for r in held_out]) > 0.95
    # Labels of held-out documents change nothing.
    other = labels.selectExpr("doc_id", "IF(crc32(cast(doc_id AS string)) % 4 = 2, 1 - toxic, toxic) AS toxic")
    assert sorted(map(repr, toxicity.score_toxicity(docs, other).collect())) == sorted(map(repr, got))


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {1.0}
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    text = " ".join(re.sub("[^a-z]", "x", f"w{i:x}") for i in range(3000))
    whole = [(n.tolist(), some) for n, some in toxicity.blocks([text, "", "a b"])]
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 500)
    parts = [*toxicity.blocks([text, "", "a b"])]
    assert len(parts) > 10 and "".join(t for n, some in parts for k, t in zip(n, some) if k == 0) == text
    assert whole == [([0, 2], [text, "a b"])]
    assert len(toxicity.read_words([t for _, some in parts for t in some]).words) == 3002
