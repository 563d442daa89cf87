"""Prefix trees, language identification and whitening against plain Python on small made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest

from storeloom.llm import languages, prefixtree, whitening

TURNS = "conv_id long, turn long, role string, text string, node string, saved long"


def tree(rows, listed=()):
    """Every sequence of first turns with its figures, from lists of turns."""
    talks = collections.defaultdict(list, {c: [] for c in listed})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(turns)] for c, turns in talks.items()}
    members = collections.defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    below, leaves, saved = collections.defaultdict(list), {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[p] for p in below[path])
        if path:
            below[path[:-1]].append(path)
    digest = lambda path: hashlib.sha256(
        ",".join(str(c) for c in members[path] if len(talks[c]) == len(path)).encode()).hexdigest()
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(below[p]), leaves[p], saved[p], digest(p))
                  for p, m in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_tree_of_long_shared_and_odd_conversations(spark):
    pick = random.Random(3)
    # invented turns: one conversation of 90 turns, a common opening, copies, nulls and repeated numbers
    rows = [(5, t, "user", f"step {t}", "x", 0) for t in range(90)]
    rows += [(c, t, "user", ("hello", "how", pick.choice("ab"), pick.choice("abc"))[t], "x", 0) for c in range(100, 140) for t in range(4)]
    rows += [(200, None, None, None, "x", 0), (200, 0, "user", "hello", "x", 0), (201, 1, "user", "b", "x", 0),
             (201, 1, "user", "a", "x", 0), (None, 1, "user", "nobody", "x", 0), (202, 0, "user", "é" * 300_000, "x", 0)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    # turns with one number stand in an order fixed by their content, which need not be alphabetical
    order = [r["text"] for r in turns.filter("conv_id = 201").selectExpr(
        "text", f"{prefixtree.TURN} as said").orderBy("said").collect()]
    rows = [(c, 1 + order.index(text), role, text) if c == 201 else (c, turn, role, text) for c, turn, role, text, *_ in rows]
    listed = spark.createDataFrame([(7,), (8,), (100,), (None,)], "conv_id long")
    assert found(prefixtree.prefix_tree(turns, listed)) == tree(rows, [7, 8])


def test_tree_without_conversations(spark):
    assert prefixtree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_digest_of_many_members_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefixtree, "BLOCK", 7)
    rows = [(c, 0, "user", "same") for c in range(-20, 60)]  # invented
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found(prefixtree.prefix_tree(turns)) == tree(rows)


def speech(pick, syllables, n):
    return " ".join("".join(pick.choice(syllables) for _ in range(pick.choice((1, 1, 2, 3)))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    pick = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi", "ré"], "bb": ["ost", "ig", "ung", "mi"], "cc": ["shi", "tsu", "lo", "ne"]}  # invented
    rows = [(i, speech(pick, sounds[lang], 30), lang) for i, lang in enumerate(pick.choices(list(sounds), [8, 1, 1], k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn(docs.filter("doc_id < 300"))
    got = {r["doc_id"]: r for r in languages.identify(docs.filter("doc_id >= 300").drop("lang"), model).collect()}
    right = [got[i]["lang_pred"] == lang for i, _, lang in rows[300:]]
    assert len(got) == 100 and sum(right) >= 98 and all(0 <= r["score"] <= 1 for r in got.values())


def test_language_backs_off_to_shorter_sequences():
    logs = np.log(np.array([[0.9, 0.1], [0.2, 0.8]]))
    model = languages.Model(["aa", "bb"], languages.Frequencies({"kalo": 0}, logs[:1]), languages.Frequencies({"ung": 0, "k": 1}, logs))
    guess = languages.guesser(model)
    assert guess("kalo")[0] == "aa" and guess("xung")[0] == "aa"  # the known word; the longest known part
    assert guess("kx")[0] == "bb" and guess("KX, 12!")[0] == "bb"
    assert guess("xyz") == ("aa", 0.5)
    assert guess("") == guess(None) == guess("12 ½ _ !") == ("und", 0.0)


def test_words_of_long_texts_are_whole(monkeypatch):
    text = "ab cde, " * 50 + "x²"
    want = languages.words_of(text)
    monkeypatch.setattr(languages, "SLICE", 5)
    assert languages.words_of(text) == want == {"ab": 50, "cde": 50, "x²": 1}


def test_languages_of_odd_rows(spark):
    shape = "doc_id long, text string, lang string, lang_pred string, score string"
    docs = spark.createDataFrame([(None, "ka lo", "aa", "x", "y"), (1, None, "aa", "x", "y"), (1, "ka", None, "x", "y"),
                                  (1, "ka", None, "x", "y"), (2, "ost", "bb", "x", "y")], shape)
    got = sorted((r["doc_id"] or 0, r["lang_pred"]) for r in languages.identify(docs, languages.learn(docs)).collect())
    assert got == [(0, "aa"), (1, "aa"), (1, "aa"), (1, "und"), (2, "bb")]
    nothing = languages.learn(docs.limit(0))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}
    assert languages.identify(docs.limit(0), nothing).count() == 0


VECTORS = "vec_id long, embedding array<double>, x int, n int"


@pytest.mark.parametrize("stretch", [1, 1e5])
def test_whitening_agrees_with_eigenvectors(spark, stretch):
    pick = np.random.default_rng(1)
    data = pick.normal(size=(500, 6)) * [9 * stretch, 5, 3, 2, 1, 0.5] @ np.linalg.qr(pick.normal(size=(6, 6)))[0]
    rows = [(i, [float(c) for c in v], 0, 0) for i, v in enumerate(np.vstack([data, np.repeat(data[:1], 300, axis=0)]))]
    x = np.floor(256 * np.array([r[1] for r in rows]))
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    sizes, axes = np.linalg.svd(once - sums / n, full_matrices=False)[1:]
    values, want = sizes ** 2 / n, (x - sums / n) @ axes[:4].T / (sizes[:4] / np.sqrt(n))
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    assert len(got) == 4 * len(rows)
    table = np.zeros((len(rows), 4))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9
    signs = np.sign((table * want).sum(axis=0))
    assert np.abs(table * signs - want).max() < 1e-7


def test_whitening_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0, 3.0], 0, 0), (1, [1.0, 1.0, 3.0], 0, 0), (None, [2.0, 1.0, 3.0], 0, 0), (2, None, 0, 0), (3, [], 0, 0),
            (4, [0.0, None, 1.0], 0, 0), (5, [0.0, nan, 1.0], 0, 0), (6, [0.0, inf, 1.0], 0, 0), (7, [1.0], 0, 0)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    # only the first dimension varies, so there is one component
    assert sorted((r["vec_id"] or 0, r["component"], round(abs(r["whitened"]), 6)) for r in got) == [
        (0, 1, 1.224745), (1, 1, 0.0), (1, 1, 1.224745)]
    for same in (rows[:1] * 3, []):
        assert whitening.whiten(spark.createDataFrame(same, VECTORS)).count() == 0
