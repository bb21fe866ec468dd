"""Exact removal of repeated passages, by super-k-mers.

A window is ``WINDOW_WORDS`` consecutive words. Its minimiser is the least hash among the
short word groups in it, and neighbouring windows mostly share theirs. Such a run of windows
travels as one packed string to the bucket of its minimiser, so equal windows meet there
without each being sent on its own. Sorting the windows of a bucket finds those that
also start earlier; their words are then removed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table

WINDOW_WORDS = 20
GROUP_WORDS = 4

#: Words gathered before their packed strings are sent; bounds a task's memory.
BLOCK_WORDS = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PACKED = pa.schema([("bucket", pa.int32()), ("packed", pa.binary())])
_REPEATS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def split_words(text: str | None) -> list[bytes]:
    """Stretches without ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    hashes *= _MIX
    return hashes ^ (hashes >> np.uint64(29))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words, joined from hashes of 1, 2, 4, ... words."""
    def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = (left[:len(right)] * _MIX) ^ right
        mixed *= _MIX
        return mixed ^ (mixed >> np.uint64(31))

    block, width, done, joined = hashes, 1, 0, None
    while width <= size:
        if size & width:
            joined = block if joined is None else join(joined, block[done:])
            done += width
        if 2 * width <= size:
            block = join(block, block[width:])
        width *= 2
    return joined[:len(hashes) - size + 1]


def minimisers(hashes: np.ndarray, window: int, group: int) -> np.ndarray:
    """The least group hash in every window of ``window`` words."""
    least, width, wanted = rolling(hashes, group), 1, window - group + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def earlier_elsewhere(runs: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """Word ranges ``(doc_id, first, last)`` of windows that also start earlier.

    ``runs`` are packed strings with the document and word position where they start. Hashes
    bring equal windows together in document order; the words themselves then decide.
    """
    runs = sorted(set(runs))  # a repeated row is no repeat of itself
    line = b" ".join([packed for _, _, packed in runs])
    words = line.split(b" ")
    sizes = np.fromiter((packed.count(b" ") + 1 for _, _, packed in runs), np.int64, len(runs))
    owner = np.repeat(np.arange(len(runs)), sizes)
    position = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    offsets = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]
    whole = np.flatnonzero(position <= sizes[owner] - window)  # windows within one packed string
    hashes = rolling(word_hashes(words), window)[whole]
    order = np.argsort(hashes, kind="stable")  # stable: by document, then position
    same = np.r_[False, hashes[order[1:]] == hashes[order[:-1]]]
    heads: dict[bytes, None] = {}
    found: list[tuple[int, int]] = []
    for at in np.flatnonzero(same | np.r_[same[1:], False]).tolist():
        if not same[at]:
            heads = {}
        k = whole[order[at]]
        text = line[offsets[k]:offsets[k + window] - 1]
        if text in heads:
            found.append((int(owner[k]), int(position[k])))
        heads[text] = None
    found.sort()
    held: list[int] | None = None
    for number, place in found:
        if held and held[0] == number and place <= held[2] + window:
            held[2] = place
            continue
        if held:
            yield runs[held[0]][0], runs[held[0]][1] + held[1], runs[held[0]][1] + held[2] + window - 1
        held = [number, place, place]
    if held:
        yield runs[held[0]][0], runs[held[0]][1] + held[1], runs[held[0]][1] + held[2] + window - 1


def _pack(runs: dict[bytes, tuple[int, int]], bucket_of: dict[bytes, int]) -> pa.RecordBatch:
    by_bucket: dict[int, list[bytes]] = {}
    for packed, bucket in bucket_of.items():
        by_bucket.setdefault(bucket, []).append(packed)
    compress = zstandard.ZstdCompressor(level=3).compress
    blobs = [compress(b"\n".join(b"%d %d %s" % (*runs[p], p) for p in packed)) for packed in by_bucket.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(by_bucket), pa.int32()), pa.array(blobs, pa.binary())],
                                      schema=_PACKED)


def _unpack(blob: bytes) -> Iterator[tuple[int, int, bytes]]:
    for line in zstandard.ZstdDecompressor().decompress(blob).split(b"\n"):
        doc_id, start, packed = line.split(b" ", 2)
        yield int(doc_id), int(start), packed


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, group: int = GROUP_WORDS) -> DataFrame:
    """Word ranges ``(doc_id, first, last)`` covered by windows that also start earlier.

    ``docs`` has unique, non-null ``doc_id`` and ``text``. Of equal packed strings in a block
    only the earliest is sent, since the others are known to be repeats, so a passage that
    very many documents share reaches its bucket once per block.
    """
    buckets = 8 * max(1, docs.rdd.getNumPartitions())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, tuple[int, int]] = {}
        bucket_of: dict[bytes, int] = {}
        words_held, repeats = 0, []

        def flush() -> pa.RecordBatch:
            packed = _pack(first, bucket_of)
            known = b"\n".join(b"%d %d %d" % r for r in repeats)
            if known:
                marks = pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()),
                                                    pa.array([zstandard.compress(known)], pa.binary())],
                                                   schema=_PACKED)
                packed = pa.concat_batches([packed, marks])
            first.clear(), bucket_of.clear(), repeats.clear()
            return packed

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = split_words(text)
                if len(words) < window:
                    continue
                least = minimisers(word_hashes(words), window, group)
                edges = np.flatnonzero(least[1:] != least[:-1]) + 1
                for a, b, m in zip([0, *edges.tolist()], [*edges.tolist(), len(least)],
                                   (least[np.r_[0, edges]] % np.uint64(buckets)).tolist()):
                    packed = b" ".join(words[a:b + window - 1])
                    here, there = (doc_id, a), first.get(packed)
                    if there is not None and there != here:
                        later = max(here, there)
                        repeats.append((*later, later[1] + b - a + window - 2))
                        here = min(here, there)
                    first[packed], bucket_of[packed] = here, int(m)
                words_held += len(words)
                if words_held > BLOCK_WORDS:
                    yield flush()
                    words_held = 0
        yield flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, blobs = None, []

        def found() -> pa.RecordBatch:
            runs = [run for blob in blobs for run in _unpack(blob)]
            ranges = list(earlier_elsewhere(runs, window)) if runs else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*ranges) if ranges else [[]] * 3)],
                                              schema=_REPEATS)

        for batch in batches:
            for bucket, blob in zip(batch.column("bucket").to_pylist(), batch.column("packed").to_pylist()):
                if bucket < 0:
                    marks = [tuple(map(int, x.split())) for x in zstandard.decompress(blob).split(b"\n")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*marks)], schema=_REPEATS)
                    continue
                if bucket != held:
                    yield found()
                    held, blobs = bucket, []
                blobs.append(blob)
        yield found()

    sent = docs.mapInArrow(send, "bucket int, packed binary")
    spread = F.when(F.col("bucket") < 0, F.xxhash64("packed")).otherwise(F.col("bucket"))
    return (sent.withColumn("place", spread).repartition(buckets, "place").drop("place")
            .sortWithinPartitions("bucket").mapInArrow(meet, "doc_id long, first long, last long"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the passages that also start earlier, as ``doc_id, n_words, n_removed, kept``.

    Every word covered by a window of ``window`` words that also starts earlier (in a document
    with a smaller identifier, or before in the same one) goes; ``kept`` joins the others with
    single spaces. Windows are judged on the texts as given. Null and empty texts have no
    words. An identifier has to name one text; rows that repeat both are one document, and
    each comes back. Rows without identifier have no place in the order and keep all words.
    """
    texts = documents(docs, id_col, text_col)
    ranges = repeated_ranges(texts.where("doc_id IS NOT NULL"), window).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("ranges"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(column: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(column, ranges):
            words = split_words(text)
            gone = np.zeros(len(words), bool)
            for span in spans if spans is not None else ():
                gone[span["first"]:span["last"] + 1] = True
            left = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (texts.join(ranges, "doc_id", "left").select("doc_id", cut("text", "ranges").alias("c"))
            .select("doc_id", "c.*"))


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that repeat across ``documents``, reported by digest of what stays."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
