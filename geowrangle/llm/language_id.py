"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a bounded sample
of its text. A text is parsed against it from left to right into the longest
phrases that occur in the sample; the language whose parse needs the fewest
phrases a letter is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.llm.texts import SLICE_BYTES, run_sums, slices, spans, starts
from geowrangle.sources.tables import read_table

#: What a text without any letter gets.
UNDETERMINED = "und"
#: The sample of a language: about so many documents, and so many characters from somewhere in each.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 400
#: Symbols that automata tell apart: other characters, letters of no sample, and those that letters are written in.
SYMBOLS = 64
#: Texts are parsed in blocks of so many symbols, side by side.
BLOCK = 1024


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    move, link, length = [{}], [-1], [0]
    last = 0
    for s in symbols:
        new = len(move)
        move.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and s not in move[at]:
            move[at][s] = new
            at = link[at]
        if at >= 0:
            to = move[at][s]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(move)
                move.append(dict(move[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and move[at].get(s) == to:
                    move[at][s] = twin
                    at = link[at]
        last = new
    return move


def parse_table(symbols: list[int], width: int = SYMBOLS) -> np.ndarray:
    """The automaton as a table for greedy parsing, indexed by state * width + symbol.

    An entry is twice the next state's first index, plus 1 where the phrase had
    to end and the symbol begins another one.
    """
    moves = suffix_automaton(symbols)
    table = np.empty((len(moves), width), np.int32)
    first = np.zeros(width, np.int64)
    for s, to in moves[0].items():
        first[s] = to
    table[:] = first * width * 2 + 1
    for at, row in enumerate(moves):
        for s, to in row.items():
            table[at, s] = to * width * 2
    return table.ravel()


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_codes(counts: list[int], width: int = SYMBOLS) -> list[tuple[int, ...]]:
    """Huffman codes of letters, in symbols from 2 on: one symbol for frequent letters, several for rare ones of a large alphabet."""
    n = width - 2
    if len(counts) <= n:
        return [(s,) for s in range(2, len(counts) + 2)]
    codes: list[tuple[int, ...]] = [()] * len(counts)
    heap = [(count, i, [i]) for i, count in enumerate(counts)]
    heapify(heap)
    take, made = 2 + (len(counts) - 2) % (n - 1), len(counts)  # the first group may be smaller, so that all others are full
    while len(heap) > 1:
        group = [heappop(heap) for _ in range(take)]
        for s, (_, _, letters) in enumerate(group, 2):
            for i in letters:
                codes[i] = (s, *codes[i])
        heappush(heap, (sum(g[0] for g in group), made, [i for g in group for i in g[2]]))
        take, made = n, made + 1
    return codes


def symbol_map(samples: list[str], width: int = SYMBOLS) -> np.ndarray:
    """A row of symbols for each code point, filled up with 0: only 0 for all but letters, 1 for letters of no sample."""
    letters = pd.Series(list("".join(samples).lower()), dtype=object)
    counts = letters[letters.map(str.isalpha).astype(bool)].value_counts()
    codes = letter_codes(counts.tolist(), width)
    of = np.zeros((0x110000, max(map(len, codes), default=1)), np.uint8)
    of[:, 0] = _letters()
    for letter, code in zip(counts.index, codes):
        of[ord(letter), : len(code)] = code
    return of


def to_symbols(texts: list[str | None], of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols in a row, a single 0 for each stretch without letters, and the offset of each text."""
    lower = [(t or "").lower() + " " for t in texts]
    symbols = of.take(np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32), axis=0)
    keep = symbols > 0
    keep[:1, 0] = True
    keep[1:, 0] |= symbols[:-1, 0] > 0
    at = starts(np.fromiter(map(len, lower), np.int64, len(lower)))
    return symbols[keep], starts(keep.ravel())[at * of.shape[1]]


def count_phrases(symbols: np.ndarray, at: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text against each table; every block of a text begins a phrase."""
    blocks = -(-np.diff(at) // BLOCK)
    begin = np.repeat(at[:-1], blocks) + BLOCK * spans(np.zeros(len(blocks), np.int64), blocks)
    length = np.minimum(np.repeat(at[1:], blocks) - begin, BLOCK)
    longest = np.argsort(-length, kind="stable")
    grid = np.zeros((BLOCK, len(begin)), np.uint8)
    column = np.repeat(np.arange(len(begin)), length[longest])
    grid[spans(np.zeros(len(begin), np.int64), length[longest]), column] = symbols[spans(begin[longest], length[longest])]
    alive = len(begin) - np.searchsorted(np.sort(length), np.arange(BLOCK), "right")
    out = np.zeros((len(tables), len(blocks)), np.int64)
    for i, table in enumerate(tables):
        state, phrases = np.zeros(len(begin), np.int32), np.ones(len(begin), np.int32)
        for row, n in zip(grid, alive):
            if not n:
                break
            entry = table[state[:n] + row[:n]]
            phrases[:n] += entry & 1
            np.right_shift(entry, 1, out=state[:n])
        back = np.empty_like(phrases)
        back[longest] = phrases
        out[i] = run_sums(back, starts(blocks))
    return out


def sample_by_language(docs: DataFrame, lang: str = "lang", text: str = "text", n_docs: int = SAMPLE_DOCS,
                       n_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """About ``n_docs`` passages of ``n_chars`` characters for each language, chosen by a hash of the text; copies count once.

    A passage can lie anywhere in its text, as many texts may open with the same
    notice. All but letters is taken out first, so that no passage is without. Every language that has a text with a letter gets at least one.
    """
    rows = docs.select(docs[lang].alias("lang"), docs[text].alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / float(1 << 32)
    share = F.greatest(F.lit(float(n_docs)) / F.approx_count_distinct("text"), F.min(draw))
    shares = {r["lang"]: r["share"] for r in rows.groupBy("lang").agg(share.alias("share")).collect()}
    of_lang = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.create_map().cast("map<string,double>")
    letters = F.regexp_replace("text", "[^\\p{L}]+", " ")
    place = F.pmod(F.hash("text"), F.greatest(F.length(letters) - n_chars, F.lit(0)) + 1) + 1
    picked = rows.filter(draw <= of_lang[F.col("lang")]).distinct().select("lang", letters.substr(place, F.lit(n_chars)).alias("text"))
    found: dict[str, list[str]] = {}
    for r in picked.collect():
        found.setdefault(r["lang"], []).append(r["text"])
    return {k: " ".join(sorted(v)) for k, v in sorted(found.items())}


@lru_cache(maxsize=1)
def _model(samples: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The symbol map and a parse table for each sample, made once in a worker: they are far larger than the samples."""
    of = symbol_map(list(samples))
    return of, [parse_table(to_symbols([x], of)[0].tolist()) for x in samples]


def _predictions(batches: Iterator[pa.RecordBatch], samples: dict[str, str]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Parts of the batches, with the language and the score of each ``text``."""
    langs = list(samples)
    of, tables = _model(tuple(samples.values()))
    for batch in slices(batches, "text", SLICE_BYTES // 2):
        symbols, at = to_symbols(batch["text"].to_pylist(), of)
        known = (run_sums(symbols > 0, at) > 0) & bool(langs)
        best, score = np.zeros(len(known), np.int64), np.zeros(len(known))
        if langs:
            phrases = count_phrases(symbols, at, tables)
            best = phrases.argmin(axis=0)
            if len(langs) > 1:
                first, second = np.partition(phrases, 1, axis=0)[:2]
                score = np.where(known, 1 - first / np.maximum(second, 1), 0.0)
            else:
                score = known.astype(float)
        yield batch, pa.array([langs[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()), score


def identify(docs: DataFrame, samples: dict[str, str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text: the id column, ``lang_pred`` and ``score``.

    ``samples`` holds text by language. The score is the share of phrases that
    the best other language would need more, from 0 (a tie, which goes to the
    first language in order) to 1. Null texts, texts without a letter and all
    texts when no language is known are ``und`` with score 0. Repeated rows and
    null ids are kept; no other column is read.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, score in _predictions(batches, samples):
            yield pa.RecordBatch.from_arrays([batch["id"], names, pa.array(score)], ["id", "lang_pred", "score"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_column)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, sample_by_language(docs.filter(~held_out(docs["doc_id"]))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, samples: dict[str, str] | None = None) -> DataFrame:
    """The documents that have a letter; where ``lang`` is null, it becomes the prediction.

    Where no language could be learned, ``lang`` stays as it is. Documents keep
    their columns, repeated rows included.
    """
    known = samples or sample_by_language(docs)
    if not known:
        return docs.filter(docs["text"].rlike("\\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, names, _ in _predictions(batches, known):
            filled = [pc.coalesce(c, names) if name == "lang" else c for name, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(filled, batch.schema.names).filter(pc.not_equal(names, UNDETERMINED))

    return docs.mapInArrow(keep, docs.schema)
