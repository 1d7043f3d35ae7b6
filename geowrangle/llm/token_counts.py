"""Token counts under a unigram language model, computed once per shared word prefix.

The distinct words of a batch of texts form a trie. The best segmentation of a
prefix is the same for every word below it, so the forward scores are computed
once per trie node, level by level, and each word reads the count at its last
node. A text's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geowrangle.llm.texts import SLICE_BYTES, distinct, raw_bytes, run_sums, slices, spans, split_words, starts
from geowrangle.sources.tables import read_table

#: What stands for the white space before a word in the model's pieces.
WORD_START = "▁"
#: Log probability that a byte outside every piece has below the rarest piece.
BYTE_PENALTY = 10.0
#: When no more words than this go on, each is finished alone: a level of the trie costs as much as so many single steps.
FEW_WORDS = 32


def piece_scores(model_file: str) -> dict[bytes, float]:
    """Pieces of a sentencepiece model and their log probabilities.

    A byte-pair model ranks its pieces and gives no probabilities; the piece of
    rank r then gets Zipf's 1 / (r + 1), up to a constant factor.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    known = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i).encode(): model.get_score(i) for i in known}
    if all(s <= 0 and s == int(s) for s in scores.values()):
        total = np.log(np.sum(1 / (1 - np.array(list(scores.values())))))
        scores = {p: float(-np.log(1 - s) - total) for p, s in scores.items()}
    return scores


@lru_cache(maxsize=2)
def _piece_trie(pieces: tuple[tuple[bytes, float], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions by node and byte (0: none) and the log probability of the piece that ends at a node."""
    children: dict[tuple[int, int], int] = {}
    ending = {}
    for piece, score in pieces:
        node = 0
        for byte in piece:
            node = children.setdefault((node, byte), len(children) + 1)
        ending[node] = score
    step = np.zeros((len(children) + 1, 256), np.int32)
    if children:
        step[tuple(np.array(list(children)).T)] = list(children.values())
    score = np.full(len(children) + 1, -np.inf)
    score[list(ending)] = list(ending.values())
    return step, score


def _finish_word(rest: bytes, best: float, tokens: int, pieces: list[tuple[int, float, int]], step: memoryview, piece: memoryview,
                 unknown: float) -> int:
    """Pieces in a whole word, from the score and count at a node, the pieces that go on there and the bytes below it."""
    for byte in rest:
        pieces.append((0, best, tokens))
        best, tokens, going = best + unknown, tokens + 1, []
        for state, score, count in pieces:
            state = step[state, byte]
            if state:
                going.append((state, score, count))
                total = score + piece[state]
                if total > best or (total == best and count + 1 < tokens):
                    best, tokens = total, count + 1
        pieces = going
    return tokens


def count_word_tokens(words: pa.Array, pieces: tuple[tuple[bytes, float], ...]) -> np.ndarray:
    """Pieces in the likeliest segmentation of each word; of equally likely ones, the fewest.

    Bytes that no piece covers count one each.
    """
    step, piece = _piece_trie(pieces)
    unknown = min([s for _, s in pieces], default=0.0) - BYTE_PENALTY
    data, at = raw_bytes(words)
    left = np.diff(at)
    counts = np.zeros(len(words), np.int64)
    alive = np.flatnonzero(left)
    node = np.zeros(len(alive), np.int64)  # the trie node of each word that goes on
    best, tokens = np.zeros(1), np.zeros(1, np.int64)  # of each node at this depth
    # Pieces that began above and go on: by trie node, the state in the piece trie and the score and count before the piece.
    open_at, state, score, count = np.zeros(2, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    depth = 0
    while len(alive) > FEW_WORDS:
        # At each node one more piece begins.
        per = np.diff(open_at) + 1
        order = np.argsort(np.concatenate((np.repeat(np.arange(len(best)), per - 1), np.arange(len(best)))), kind="stable")
        state = np.concatenate((state, np.zeros(len(best), np.int64)))[order]
        score, count = np.concatenate((score, best))[order], np.concatenate((count, tokens))[order]
        open_at = starts(per)
        # Words with the same next byte share the node below.
        keys, node = np.unique(node * 256 + data[at[alive] + depth], return_inverse=True)
        parent, byte = keys >> 8, keys & 255
        taken = spans(open_at[parent], per[parent])
        child = np.repeat(np.arange(len(keys)), per[parent])
        state = step[state[taken], byte[child]].astype(np.int64)
        go = state > 0
        state, score, count, child = state[go], score[taken][go], count[taken][go], child[go]
        new, new_tokens = best[parent] + unknown, tokens[parent] + 1
        ends = np.flatnonzero(piece[state] > -np.inf)
        total = score[ends] + piece[state[ends]]
        np.maximum.at(new, child[ends], total)
        top = total == new[child[ends]]
        new_tokens[child[ends][top]] = np.iinfo(np.int64).max
        np.minimum.at(new_tokens, child[ends][top], count[ends][top] + 1)
        best, tokens, open_at = new, new_tokens, starts(np.bincount(child, minlength=len(keys)))
        depth += 1
        over = left[alive] == depth
        counts[alive[over]] = tokens[node[over]]
        alive, node = alive[~over], node[~over]
    for word, here in zip(alive.tolist(), node.tolist()):
        going = slice(open_at[here], open_at[here + 1])
        counts[word] = _finish_word(data[at[word] + depth : at[word + 1]].tobytes(), float(best[here]), int(tokens[here]), list(zip(
            state[going].tolist(), score[going].tolist(), count[going].tolist())), memoryview(step), memoryview(piece), unknown)
    return counts


def count_tokens(docs: DataFrame, pieces: dict[bytes, float], id_column: str = "doc_id", text_column: str = "text",
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Tokens of each text: the id column and ``n_tokens``.

    Words are what stands between ASCII white space. Null and empty texts have
    0 tokens; a repeated row gives a repeated result; a null id stays null.
    Only the two columns are read, so others cannot clash.
    """
    table = tuple(pieces.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", slice_bytes):
            words, at = split_words(batch["text"])
            each, codes = distinct(words)
            marked = pa.array([WORD_START + w for w in each.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(run_sums(count_word_tokens(marked, table)[codes], at))], ["id", "n_tokens"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece model: doc_id, n_tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), piece_scores(f"{folder}/piece_bpe_32k.model"))
