"""Packing documents into as few training sequences as possible, by minimum bin slack.

Only a document longer than a sequence is cut. A piece has one of ``capacity`` lengths, so a
table of at most that many counts says all that planning needs, however many documents there
are. Each sequence starts with the longest piece left; a bitset of reachable sums finds the
fullest combination with what else is left, and the combination is taken out as often as
its lengths allow. Pieces then look up their places by length and rank, on all executors.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table, run_folder, stage

CAPACITY = 2048
END_OF_DOCUMENT = 0

#: How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

PIECES = ["doc_id", "piece", "start", "length", "ids_crc32", "share", "nth"]
PLACE = "sequence_id long, offset long"


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file that lists tokens in base64 with their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def fullest_combination(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best; ``left`` counts pieces by length.

    Bit ``k`` of ``sums`` is set if some choice among the lengths seen so far adds up to
    ``k``. Longer lengths come first, so short pieces are kept for later gaps.
    """
    everything, sums, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in left if n <= room), reverse=True):
        copies, at_once = min(left[length], room // length), 1
        while copies:
            at_once = min(at_once, copies)
            steps.append((length, at_once, sums))
            sums |= sums << length * at_once & everything
            copies, at_once = copies - at_once, at_once * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, at_once, before in reversed(steps):
        if not before >> total & 1:
            total -= length * at_once
            chosen[length] = chosen.get(length, 0) + at_once
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go; ``counts`` has the number of pieces by length.

    Each row covers the pieces of one ``length`` from rank ``first`` on: ``uses`` of them go
    into every sequence from ``sequence`` on, side by side from ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // uses for n, uses in chosen.items()), 0
        for length, uses in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], uses, sequence, offset))
            offset += length * uses
            used[length] += uses * times
            left[length] -= uses * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "uses", "sequence", "offset"],
                        dtype="int64").sort_values(["length", "first"], ignore_index=True)


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_of_document: int) -> DataFrame:
    """Tokenized pieces, each with its rank ``nth`` among those of its length in its task ``share``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, share = byte_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen, closing = [0] * (capacity + 1), np.array([end_of_document], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([tokenizer.encode_to_numpy(text or "", allowed_special="all")
                                      .astype("<u4"), closing])
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop]), share, seen[length]))
                    seen[length] += 1
                    start = stop
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES)

    return docs.mapInArrow(cut, ", ".join(f"{c} long" for c in PIECES))


def fewest_sequences(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                     text_col: str = "text", capacity: int = CAPACITY,
                     end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of documents and their places in as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers,
    ``sequence_id`` and its ``offset`` there. A document ends with ``end_of_document``; one
    longer than a sequence is cut so that all pieces but the first are full, however long it
    is. A null or empty text is its closing token alone; repeated rows and rows without
    identifier are packed like any other; an empty table gives no pieces; other columns are
    not read. ``folder`` receives the pieces before they have places. ``tokenizer_path`` must
    be readable on every executor.
    """
    pieces = stage(_pieces(documents(docs, id_col, text_col), tokenizer_path, capacity, end_of_document),
                   f"{folder}/pieces")
    shares = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = stage(shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), f"{folder}/shares")
    counts = {r["length"]: r["n"] for r in  # at most one row for each length up to the capacity
              shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    most = max(counts.values(), default=0) + 1
    keys = (plan["length"] * most + plan["first"]).to_numpy()

    @F.pandas_udf(PLACE)
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = plan.iloc[np.searchsorted(keys, length * most + rank, side="right") - 1].reset_index(drop=True)
        turn = rank - row["first"]
        return pd.DataFrame({"sequence_id": row["sequence"] + turn // row["uses"],
                             "offset": row["offset"] + turn % row["uses"] * row["length"]})

    ranked = pieces.join(shares.drop("n"), ["length", "share"])
    return (ranked.withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "place.*"))


def fewest_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` with the byte-level tokenizer of the folder ``TOKENIZER_DIR``."""
    return fewest_sequences(read_table(spark, folder, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                            run_folder(spark, "fewest-sequences"))
