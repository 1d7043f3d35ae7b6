"""Text operators against plain versions of the same rules, on small rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geowrangle.llm import bpe, language_id, line_dedup, mixing, simhash, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int, line string"
#: Made-up rows: nulls in every column, repeated rows, empty and white texts, a long word.
ODD = [(1, "one two three four\nfive", "en", "a", 1, 1, "x"), (1, "one two three four\nfive", "en", "a", 1, 1, "x"), (2, None, None, None, None, None, None),
       (None, "one two three four\nfive", "en", "a", 1, 1, "x"), (3, "", "en", "b", 0, 1, "x"), (4, " \n\t ", "de", None, 3, 1, "x"),
       (5, "x" * 50_000, "de", "b", 1, 1, "x"), (6, "12 34 !!", None, "b", 8, 1, "x")]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_token_counts_equal_a_plain_forward_pass():
    random.seed(2)
    pieces = {("▁" * (random.random() < 0.3) + "".join(random.choices("abé", k=random.randrange(1, 4)))).encode(): -random.random() * 5 for _ in range(25)}
    words = ["▁" + "".join(random.choices("abéx", k=random.randrange(0, 9))) for _ in range(300)]
    unknown = min(pieces.values()) - token_counts.BYTE_PENALTY

    def plain(word: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[end - 1][0] + unknown, -best[end - 1][1] - 1)]
            ways += [(best[at][0] + pieces[word[at:end]], -best[at][1] - 1) for at in range(end) if word[at:end] in pieces]
            score, count = max(ways)
            best.append((score, -count))
        return best[-1][1]

    assert token_counts.count_word_tokens(pa.array(words), tuple(pieces.items())).tolist() == [plain(w.encode()) for w in words]


def test_token_counts_of_odd_rows(odd):
    pieces = {b"\xe2\x96\x81": -1.0, b"x": -1.0, b"xx": -1.5}
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(odd, pieces).collect()}
    assert got[2] == got[3] == got[4] == 0 and got[5] == 25_001 and token_counts.count_tokens(odd.limit(0), pieces).count() == 0


def _without_repeats(docs: dict[int, str], min_chars: int) -> dict[int, str]:
    """Removes every repeated run by comparing all runs of lines."""
    lines = {i: [(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for i, t in docs.items()}
    runs = [(i, a, b) for i in sorted(docs) for a in range(len(lines[i])) for b in range(a + 1, len(lines[i]) + 1)]
    first: dict[tuple, tuple] = {}
    gone = {i: set() for i in docs}
    for i, a, b in runs:
        run = tuple(x for _, x in lines[i][a:b])
        if sum(map(len, run)) >= min_chars and first.setdefault(run, (i, a)) != (i, a):
            end = lines[i][b][0] if b < len(lines[i]) else docs[i].count("\n") + 1
            gone[i] |= set(range(lines[i][a][0] if a else 0, end))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in docs.items()}


@pytest.mark.parametrize("frequent", [line_dedup.FREQUENT, 20])
def test_repeated_lines_go_as_in_a_comparison_of_all_runs(spark, frequent, monkeypatch):
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    random.seed(4)
    docs = {i: "\n".join(random.choice(["a", "bb", " a ", "", "ccc", "dddddddd"]) for _ in range(random.randrange(1, 14))) for i in range(20)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {r[0]: r[1] for r in line_dedup.drop_repeated_lines(rows, 8).select("row.*").collect()} == _without_repeats(docs, 8)


def test_repeated_lines_of_odd_rows(odd):
    got = line_dedup.drop_repeated_lines(odd, 10)
    texts = [(r["row"]["doc_id"], r["row"]["text"]) for r in got.collect()]
    assert texts.count((1, "one two three four\nfive")) == 2 and (None, "") in texts and (2, None) in texts and (3, "") in texts
    assert got.select("row.*").columns == odd.columns and line_dedup.drop_repeated_lines(odd.limit(0)).count() == 0


def test_phrases_equal_a_plain_parse():
    sample, texts = "banana bandana", ["ban an", "", "xyz", "nab" * 700]
    of = language_id.symbol_map([sample])
    symbols, at = language_id.to_symbols(texts, of)
    known = bytes(language_id.to_symbols([sample], of)[0])

    def plain(text: bytes) -> int:
        phrases, begin = 0, 0
        while begin < len(text):
            end = begin + 1
            while end < len(text) and text[begin : end + 1] in known:
                end += 1
            phrases, begin = phrases + 1, end
        return phrases

    blocks = [[bytes(symbols[b : min(b + language_id.BLOCK, e)]) for b in range(s, e, language_id.BLOCK)] for s, e in zip(at[:-1], at[1:])]
    table = language_id.parse_table(list(known))
    assert language_id.count_phrases(symbols, at, [table])[0].tolist() == [sum(map(plain, b)) for b in blocks]


def test_letters_of_large_alphabets_are_told_apart():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 5000)]
    of = language_id.symbol_map(["the most frequent letters " * 1000, "".join(letters)])
    symbols, at = language_id.to_symbols(letters, of)
    assert len({bytes(symbols[s:e]) for s, e in zip(at[:-1], at[1:])}) == len(letters)
    assert len(language_id.to_symbols(["the most"], of)[0]) == len("the most ")


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf_dir).filter("held_out").join(docs, "doc_id").filter("lang is not null")
    assert found.filter("lang = lang_pred").count() > 0.95 * found.count()


def test_languages_of_odd_rows(odd):
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(odd, {"en": "one two three", "de": "xxx"}).collect()}
    assert got[2] == got[3] == got[4] == got[6] == ("und", 0.0) and got[1][0] == "en" and got[5][0] == "de"
    assert {r[0] for r in language_id.identify(odd, {}).select("lang_pred").collect()} == {"und"}
    kept = language_id.keep_identified(odd)
    assert kept.columns == odd.columns and kept.count() == 4 and language_id.keep_identified(odd.limit(0)).count() == 0


def test_every_language_is_sampled_however_often_a_text_repeats(spark):
    copies = spark.range(20_000).select(F.concat(F.lit("la page "), F.char(97 + F.col("id") % 5)).alias("text"), F.lit("fr").alias("lang"))
    others = spark.range(3000).select(F.concat(F.lit("the page "), "id").alias("text"), F.lit("en").alias("lang"))
    samples = language_id.sample_by_language(copies.union(others))
    assert samples["fr"] == "la page a la page b la page c la page d la page e" and 50 < samples["en"].count("page") < 200
    assert set(language_id.sample_by_language(copies.union(others), n_docs=0)) == {"en", "fr"}


def test_samples_hold_more_than_a_shared_opening(spark):
    docs = spark.range(50).select(F.concat(F.lit("all rights reserved " * 20 + "1 " * 400), F.repeat(F.lit("le texte "), F.lit(200))).alias("text"), F.col("id").cast("string").alias("n"), F.lit("fr").alias("lang"))
    sample = language_id.sample_by_language(docs.withColumn("text", F.concat("text", "n")))["fr"]
    assert sample.count("texte") > 5 * sample.count("rights")


def test_documents_stay_where_no_language_is_known(odd):
    kept = language_id.keep_identified(odd.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["1", "1", "5", "None"] and {r["lang"] for r in kept} == {None}


def test_toxicity_of_held_out_documents(spark, small_dir):
    root = os.path.dirname(small_dir)
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, f"{root}/sf0.1").filter("held_out").join(labels, "doc_id").toPandas()
    rank, toxic = found["score"].rank(), found["toxic"] == 1
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95 and found.loc[~toxic, "predicted"].mean() < 0.01


def test_repeated_rows_do_not_swell_the_toxicity_sample(spark):
    # Made-up texts; one id stands in many equal rows.
    rows = [(i, f"{'rotten' if i % 2 else 'kind'} word{i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    once, often = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows + rows[:1] * 500))
    want = sorted(map(tuple, toxicity.learn(once, labels).collect()))
    assert want and sorted(map(tuple, toxicity.learn(often, labels).collect())) == want
    kept = toxicity._first(iter([(1, np.arange(3)), (0, np.arange(9)), (0, np.arange(2)), (1, np.arange(1))]), 5)
    assert [(label, len(found)) for label, found in kept] == [(1, 3), (0, 2)]


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score(odd, toxicity.learn(odd, labels))
    assert got.count() == len(ODD) and got.filter("score between 0 and 1").count() == len(ODD)
    assert toxicity.score(odd, toxicity.learn(odd.limit(0), labels.limit(0))).select("score").distinct().collect()[0][0] == 0.5


def test_fingerprint_keys_find_every_link(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60).tolist()
    bits = {b ^ int(sum(1 << int(f) for f in rng.choice(63, n, replace=False))) for b in base for n in (0, 1, 2, 3, 4) for _ in range(3)}
    got = {tuple(r) for r in simhash.links(spark.createDataFrame([(b,) for b in bits], "bits long")).collect()}
    assert got == {(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 3}


def test_near_duplicates_of_odd_rows(odd):
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd).collect()]
    assert got.count((1, 1)) == 2 and (None, 1) in got and {(2, 2), (3, 2), (4, 2)} <= set(got) and len(got) == len(ODD)
    kept = simhash.keep_one_of_each_group(odd)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5, 6] and kept.columns == odd.columns
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_texts_that_share_an_id_are_kept_apart(spark):
    rows = spark.createDataFrame([(1, "one two three four"), (1, "five six seven eight"), (2, "five six seven eight")], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one_of_each_group(rows).collect()) == [(1, "five six seven eight"), (1, "one two three four")]


def _plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares the excess out again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * share > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if s in above else weight[s] * share for s in open_}
        if not above:
            break
        left, open_ = left - sum(2 * sizes[s] for s in above), open_ - above
    return target


def test_mix_meets_its_targets(spark):
    random.seed(5)
    sources = ["a", "b", "é", "z", "Z", None, "tiny"]
    rows = [(i, "w " * random.randrange(0, 40), s) for i in range(3000) for s in [random.choices(sources, [900, 5, 30, 200, 80, 50, 1])[0]]]
    got = mixing.mix(mixing.measured(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id")).toPandas()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    want = _plain_targets({None if s != s else s: int(n) for s, n in sizes.items()})
    for source, part in got.groupby("source", dropna=False):
        target = want[None if source != source else source]
        assert part["target"].iloc[0] == pytest.approx(target) and abs(part["taken"].sum() - target) <= 40
    assert (got["taken"] <= 2 * got["size"]).all() and (got["source_size"] > 0).all()


def test_mix_of_odd_rows(odd):
    got = mixing.mix(mixing.measured(odd, "doc_id"))
    assert got.count() == len(ODD) and got.filter("size = 0 and taken != 0").count() == 0
    taken = mixing.take_mix(odd)
    assert taken.columns == odd.columns and taken.filter("trim(text) = '' or text is null").count() == 0
    assert mixing.mix(mixing.measured(odd.limit(0))).count() == 0 and mixing.take_mix(odd.filter("doc_id in (2, 3)")).count() == 0


@pytest.mark.parametrize("rounds", [bpe.SHARED_ROUNDS, 1])
def test_tokens_equal_those_of_the_tokenizers_library(rounds, monkeypatch):
    monkeypatch.setattr(bpe, "SHARED_ROUNDS", rounds)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.Coder(bpe.read_config())
    random.seed(6)
    odd = [*map(chr, (9, 10, 13, 28, 31, 32, 32, 133, 160, 0x200B, 0x2028, 0x3000, 0xFEFF, 0, 0x1F600, 0x301, 0x2160, 0x661, 233)), *"aaab''sstrell 129.!", "<|endoftext|>"]
    texts = ["".join(random.choices(odd, k=random.randrange(60))) for _ in range(2000)] + ["", "a" * 5000, "<|endoftext|>", "".join(random.choices("etaoinshrdlu", k=50_000))]
    ids, at = ours.encode(texts)
    for a, b, want in zip(at[:-1], at[1:], theirs.encode_batch(texts, add_special_tokens=False)):
        assert ids[a:b].tolist() == want.ids and ours.decode(ids[a:b]) == theirs.decode(want.ids, skip_special_tokens=False)


def test_tokens_of_odd_rows_come_back(odd):
    config = bpe.read_config()
    back = {(r["doc_id"], r["text"]) for r in bpe.decode(bpe.encode(odd, config), config).collect()}
    assert back == {(r[0], r[1] or "") for r in ODD} and bpe.encode(odd.limit(0), config).count() == 0
