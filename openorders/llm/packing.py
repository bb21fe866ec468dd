"""Packing documents into training sequences of a fixed length, in their order.

The tokens of a share of the documents form one stream. Dynamic programming picks where to
cut it into windows of at most ``length`` tokens: at a document's end for free, at a
sentence's end or, on a coarse grid, within a sentence for a penalty. What it minimises is
padding plus penalties. The best start of a window that ends at a given cut is the least of
a sliding range, so a monotone queue finds it in constant time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from openorders.llm.common import documents, read_table

LENGTH = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 1.0
TRUNCATION_PENALTY = 8.0

#: Within sentences, cuts are considered at every so many tokens of the stream.
GRID = 32

#: Tokens that are planned at once; the last, unfinished window goes on with the next ones.
PLAN_TOKENS = 1 << 20

#: Remembered words; the memory is emptied when it is full.
WORDS_KEPT = 800_000

#: Characters for which lower-casing and splitting into words need no more than these patterns.
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]|<\|")
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]"
                   r"|[^\s0-9a-zß-öø-ÿ]+")


class WordTokenizer:
    """A tokenizer with word ends that remembers the ids of words it has seen.

    Most words of a corpus repeat, so looking them up beats merging their characters again.
    Texts with characters outside Western European scripts, or with a special token's
    markers, are encoded whole by the tokenizer itself; the ids are the same either way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.sentence_ends = np.array([i for t, i in vocabulary.items()
                                       if t in {f"{c}{suffix or ''}" for c in (".", "!", "?", "...")}])
        self.by_word = bool(suffix)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, "<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Encode new words, many at once, and split the ids where words end."""
        for start in range(0, len(words), 1000):
            part = words[start:start + 1000]
            ids = self._encode(" ".join(part))
            ends = (np.flatnonzero(self.is_end[ids]) + 1).tolist()
            if len(ends) != len(part):
                raise ValueError("this tokenizer does not mark each word's end")
            self.words.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, [0, *ends], ends))

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new stretches between white space; most are one or two words."""
        split = [_WORD.findall(c.lower()) for c in chunks]
        self._learn_words([w for w in set().union(*split) if w not in self.words])
        self.chunks.update((c, b"".join([self.words[w] for w in words])) for c, words in zip(chunks, split))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens."""
        for start in range(0, len(texts), 256):
            for kept in (self.words, self.chunks):
                if len(kept) > WORDS_KEPT:
                    kept.clear()
            part = texts[start:start + 256]
            split = [t.split() if self.by_word and not _OTHER.search(t) else None for t in part]
            if new := [c for c in set().union(*filter(None, split)) if c not in self.chunks]:
                self._learn(new)
            for text, chunks in zip(part, split):
                yield self._encode(text) if chunks is None else np.frombuffer(
                    b"".join(map(self.chunks.__getitem__, chunks)), "<u4")


def plan_cuts(positions: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The ``positions`` at which to end windows, the last one included.

    ``positions`` are rising token offsets with ``penalties`` for cutting there; neighbours
    lie at most ``length`` apart, and so does the first one from 0.
    """
    at, cost = [0, *positions.tolist()], [0.0, *penalties.tolist()]
    back = [0] * len(at)
    # Padding grows with a window's start, so starts are ranked by their total plus their offset.
    queue = deque([(0, 0, 0.0)])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        back[j], _, rank = queue[0]
        rank += length + cost[j]
        while queue and queue[-1][2] >= rank:
            queue.pop()
        queue.append((j, here, rank))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return np.array(cuts[::-1])


def cut_candidates(ids: np.ndarray, document_ends: np.ndarray,
                   sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets at which the stream ``ids`` may be cut, and the penalty of each."""
    after = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    natural = np.union1d(document_ends, after)
    gaps = np.diff(natural, prepend=0)
    wide = np.flatnonzero(gaps > GRID)
    inside = [np.arange(natural[k] - gaps[k] + GRID, natural[k], GRID) for k in wide]
    positions = np.union1d(natural, np.concatenate([[], *inside]).astype(np.int64))
    penalties = np.full(len(positions), TRUNCATION_PENALTY)
    penalties[np.searchsorted(positions, after)] = SENTENCE_PENALTY
    penalties[np.searchsorted(positions, document_ends)] = 0.0
    return positions, penalties


class Packer:
    """Packs one share of the documents; holds the tokens of windows not yet closed."""

    def __init__(self, sentence_ends: np.ndarray, length: int, first_sequence: int):
        self.sentence_ends, self.length, self.sequence = sentence_ends, length, first_sequence
        self.documents: list[tuple[int | None, int, np.ndarray]] = []  # id, tokens gone, the rest
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.documents.append((doc_id, 0, ids))
        self.waiting += len(ids)
        if self.waiting >= PLAN_TOKENS:
            yield self.close(last=False)

    def close(self, last: bool = True) -> pa.RecordBatch:
        """Pieces of all planned windows, but for the final one unless it is the ``last`` call."""
        ids = np.concatenate([np.zeros(0, "<u4"), *[rest for _, _, rest in self.documents]])
        ends = np.cumsum([len(rest) for _, _, rest in self.documents], dtype=np.int64)
        cuts = plan_cuts(*cut_candidates(ids, ends, self.sentence_ends), self.length) \
            if len(ids) else ends
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        stops = np.union1d(ends[ends < done], cuts)
        starts = np.r_[0, stops[:-1]][:len(stops)].astype(np.int64)
        owner = np.searchsorted(ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        gone = np.array([g for _, g, _ in self.documents], np.int64)
        sizes = np.diff(ends, prepend=0)
        columns = [
            pa.array([self.documents[k][0] for k in owner], pa.int64()),
            starts - (ends - sizes)[owner] + gone[owner],
            stops - starts,
            np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)], np.int64),
            (gone + sizes)[owner],
            self.sequence + window,
            starts - np.r_[0, cuts].astype(np.int64)[window],
        ] if len(stops) else [pa.array([], pa.int64())] * len(PIECES)
        self.sequence += len(cuts)
        left = int(np.searchsorted(ends, done, side="right"))
        begins = ends - sizes
        self.documents = [(d, g + max(0, done - int(b)), rest[max(0, done - int(b)):])
                          for (d, g, rest), b in zip(self.documents[left:], begins[left:])]
        self.waiting = len(ids) - done
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES)


PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def packed_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                  text_col: str = "text", length: int = LENGTH,
                  end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers, ``doc_tokens``
    of its whole document with the closing ``end_of_document``, ``sequence_id`` and its
    ``offset`` there. Each task packs the rows it reads in their order, so no text is
    shuffled; only a task's last sequence may be short. A null or empty text is its closing
    token alone, repeated rows and rows without identifier are packed like any other, and an
    empty table gives no pieces. ``tokenizer_path`` must be readable on every executor.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        packer = Packer(tokenizer.sentence_ends, length, TaskContext.get().partitionId() << 32)
        closing = np.array([end_of_document], "<u4")
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                yield from packer.add(doc_id, np.concatenate([ids, closing]))
        yield packer.close()

    return documents(docs, id_col, text_col).mapInArrow(pack, ", ".join(f"{c} long" for c in PIECES))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks find its words known."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    return WordTokenizer(path)


def packing_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` with the word tokenizer of the folder ``TOKENIZER_DIR``."""
    return packed_pieces(read_table(spark, folder, "documents"), packing_tokenizer())
