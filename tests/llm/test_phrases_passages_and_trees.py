"""Phrase mining, passage removal and conversation trees against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from geowrangle.llm.collocations import collocations
from geowrangle.llm.conversation_trie import prefix_tree
from geowrangle.llm.passage_dedup import drop_repeated_passages, repeated_spans


def _plain_collocations(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if a >= min_count}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= often[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * words[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_equal_plain_counts(spark, top):
    rng = random.Random(5)
    texts = [(rng.choice(["en", "de", None]), "".join(rng.choice(["a", "Bb", "ß", "the", "of", "\x01"]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(90)))
             for _ in range(60)] + [("en", None), ("en", ""), ("fr", " .. \n"), ("xx", "over and over and over and over and over")]
    rows = spark.createDataFrame([(*t, 1, 2) for t in texts], "lang string, text string, n long, phrase int").repartition(5)
    assert sorted(map(tuple, collocations(rows, 4, top).collect())) == _plain_collocations(texts, 4, top)
    assert collocations(rows.limit(0)).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    """Numbers whose products pass 64 bits keep every digit in the expression that scores a cut."""
    a, n, l, r = 9_007_199_254_740_993, 99_999_999_999_999_989, 9_007_199_254_740_995, 9_007_199_254_740_997
    got = spark.sql(f"SELECT (cast({a}L AS decimal(19, 0)) * 1000 * {n}L) div (cast({l}L AS decimal(19, 0)) * {r}L)").first()[0]
    assert got == 1000 * a * n // (l * r)


def _plain_passages(texts, length):
    texts = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = {j for k in range(len(t) - length + 1) if counts[t[k : k + length]] > 1 for j in range(k, k + length)}
        out.append((i, len(t), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(t) if j not in gone)))
    return sorted(out, key=repr)


#: Made-up texts: copies, shared passages, periods, every length around that of a passage, no text.
_PASSAGE = "".join(random.Random(1).choices("abcdé ", k=230))
PASSAGES = [(1, "x" * 700), (2, "ab" * 300 + "c" * 201), (3, "y" + "x" * 61 + "z"), (4, "q" * 60), (5, None), (6, ""), (7, "r" * 59), (None, "w" * 61), (8, "w" * 61), (8, "w" * 61),
            (9, "one " + _PASSAGE), (10, _PASSAGE[:-7] + " two"), (11, _PASSAGE[20:150] + "three" + _PASSAGE[90:]), (12, "äöü" * 50)]


@pytest.mark.parametrize("max_pieces", [50_000, 1])
def test_repeated_passages_go_as_in_a_comparison_of_all(spark, max_pieces, monkeypatch):
    monkeypatch.setattr(repeated_spans, "__defaults__", (60, max_pieces))
    rng = random.Random(2)
    texts = PASSAGES + [(20 + i, "".join(rng.choice([_PASSAGE[:61], _PASSAGE[100:170], "-", "other words "]) for _ in range(6))) for i in range(20)]
    rows = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, kept int").repartition(4)
    got = [(r["row"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated_passages(rows, 60).collect()]
    assert sorted(got, key=repr) == _plain_passages(texts, 60)
    assert drop_repeated_passages(rows.limit(0), 60).count() == 0


def _plain_tree(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
                   for p, m in members.items()), key=repr)


@pytest.mark.parametrize("container", [20_000, 7, 1])
def test_prefix_tree_equals_a_plain_one(spark, container):
    """The turns are made up: a few short sentences and empty ones."""
    rng = random.Random(3)
    said = [("user", "hello there"), ("user", None), (None, None), ("assistant", "hello there"), ("assistant", "one two three")]
    talks = {c: [rng.choice(said[: 2 + c % 4]) for _ in range(rng.randrange(1, 6))] for c in [*range(-3, 60), 1000]}
    rows = [(c, None if not at else at, *turn, "x") for c, turns in talks.items() for at, turn in enumerate(turns)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(6)
    named = spark.createDataFrame([(c,) for c in [*talks, 2000, None]], "conv_id long")
    want = {c: [(role or "", text or "") for role, text in turns] for c, turns in talks.items()}
    assert sorted(map(tuple, prefix_tree(turns, container=container).collect()), key=repr) == _plain_tree(want)
    assert sorted(map(tuple, prefix_tree(turns, named, container).collect()), key=repr) == _plain_tree(want | {2000: []})
    assert prefix_tree(turns.limit(0)).count() == 0
