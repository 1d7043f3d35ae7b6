"""Byte-pair encoding and decoding in batched merge rounds.

The distinct words of a batch lie in one flat array of symbols. A binary search
over the sorted keys of all mergeable pairs gives each neighbouring pair its
rank. In every round each word merges its pair of the lowest rank, all words at
once, until no word has a mergeable pair.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geowrangle.llm.texts import slices, spans, starts
from geowrangle.sources.tables import read_table

#: How byte-level tokenizers cut a text into words, with white space as Unicode defines it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Rank of a pair that does not merge.
NEVER = np.iinfo(np.int32).max
#: Rounds in which every word merges its own best pair. Only very long words need more.
SHARED_ROUNDS = 100


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next one from U+0100."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = count(256)
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in "aaa", every other one, from the left; ``after`` is where the second symbol of each stands."""
    run = np.concatenate(([True], at[1:] != after[:-1]))
    return at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]


class Coder:
    """A byte-level BPE vocabulary, from the text of a tokenizer.json file."""

    def __init__(self, config: str):
        parsed = json.loads(config)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = np.array([vocabulary.get(c, -1) for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of pairs of symbols, by binary search."""
        if not len(self.keys):
            return np.full(len(left), NEVER, np.int32)
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the offset where each word starts."""
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank = np.full(len(symbols), NEVER, np.int32)  # of each symbol with the next one of its word
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done = []
        for _ in range(SHARED_ROUNDS):
            if not len(symbols):
                break
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            length = np.diff(np.append(first, len(word)))
            least = np.minimum.reduceat(rank, first)
            over = np.repeat(least == NEVER, length)
            done.append((word[over], symbols[over]))
            symbols, word, rank, least = symbols[~over], word[~over], rank[~over], np.repeat(least, length)[~over]
            at = np.flatnonzero(rank == least)
            if not len(at):
                break
            at = _every_other(at, at + 1)
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            # Only the pairs around a merged symbol are new.
            left = np.concatenate((at, at[at > 0] - 1))
            right = np.minimum(left + 1, len(symbols) - 1)
            rank[left] = np.where((word[left] == word[right]) & (left < right), self.rank(symbols[left], symbols[right]), NEVER)
        left = self._merge_by_rank(symbols, word, rank)
        done.append((word[left], symbols[left]))
        words_done = np.concatenate([w for w, _ in done])
        ids = np.concatenate([s for _, s in done])
        return ids[np.argsort(words_done, kind="stable")], starts(np.bincount(words_done, minlength=len(words)))

    def _merge_by_rank(self, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Merge all pairs in place, and return where the remaining symbols stand.

        Each round merges the pairs of one rank and touches nothing else, so that
        a word of a million letters takes no more than a few seconds.
        """
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        ranks: list[int] = []
        waiting: dict[int, list[np.ndarray]] = {}

        def wait(at: np.ndarray) -> None:
            at = at[rank[at] != NEVER]
            at = at[np.argsort(rank[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[at], prepend=-1)).tolist()
            for begin, end in zip(cuts, [*cuts[1:], len(at)]):
                r = int(rank[at[begin]])
                if r not in waiting:
                    heappush(ranks, r)
                waiting.setdefault(r, []).append(at[begin:end])

        wait(np.arange(size))
        while ranks:
            r = heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]
            if not len(at):
                continue
            at = _every_other(at, after[at])
            gone = after[at]
            symbols[at] = self.merged[r]
            symbols[gone], rank[gone] = -1, NEVER
            after[at] = after[gone]
            followed = at[after[at] < size]
            before[after[followed]] = followed
            # Only the pairs around a merged symbol are new.
            left = np.unique(np.concatenate((at, before[at[before[at] >= 0]])))
            right = np.minimum(after[left], size - 1)
            rank[left] = np.where((word[left] == word[right]) & (left < right), self.rank(symbols[left], symbols[right]), NEVER)
            wait(left)
        return np.flatnonzero(symbols >= 0)

    def _split(self, text: str) -> list[str | int]:
        """Words of a text, and the ids of the added tokens that it holds."""
        if not self.special or not any(s in text for s in self.special):
            return self.words.findall(text)
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [*self.words.findall(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return out + self.words.findall(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset where each text starts."""
        index: dict[str | int, int] = defaultdict(count().__next__)
        codes = [np.fromiter(map(index.__getitem__, self._split(t)), np.int64) for t in texts]
        words = list(index)
        ids, at = self.encode_words([b"" if isinstance(w, int) else w.encode() for w in words])
        added = [(i, w) for i, w in enumerate(words) if isinstance(w, int)]
        if added:
            ids = np.insert(ids, [at[i] for i, _ in added], [w for _, w in added])
            at = at + np.searchsorted([i for i, _ in added], np.arange(len(at)))
        flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        length = np.diff(at)[flat]
        return ids[spans(at[flat], length)], starts(length)[starts(np.fromiter(map(len, codes), np.int64, len(codes)))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD, and unknown ids nothing."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(config: str) -> Coder:
    """One coder for all batches of a worker."""
    return Coder(config)


def encode(docs: DataFrame, config: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids``: the text's token ids as little-endian unsigned 32-bit integers in a row.

    ``config`` is the text of a byte-level tokenizer.json. Added tokens are found
    in texts; none is put around them. Null and empty texts have no ids.
    Repeated rows and null ids are kept; no other column is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in slices(batches, "text"):
            ids, at = coder.encode([t or "" for t in batch["text"].to_pylist()])
            stored = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([stored[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())], ["id", "ids"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, config: str, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``ids`` and their ``text``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in slices(batches, "ids"):
            texts = [coder.decode(np.frombuffer(i or b"", "<u4")) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select(encoded[id_column].alias("id"), "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, text string").withColumnRenamed("id", id_column)


def read_config(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded text."""
    config = read_config(tokenizer_dir)
    done = decode(encode(read_table(spark, data_dir, "documents"), config), config)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
