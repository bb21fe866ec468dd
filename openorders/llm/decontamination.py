"""Benchmark decontamination: one automaton of test passages, one scan of every text.

Every run of ``WINDOW_WORDS`` words of a benchmark item, question and answer alike, is a
key of one Aho-Corasick automaton. Documents are normalised the same way and scanned once,
and matches are mapped back to word positions and to offsets in the original text.
"""

from __future__ import annotations

import re
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table

WINDOW_WORDS = 10

#: Text of benchmark items that one automaton, and so one broadcast, holds at most.
AUTOMATON_BYTES = 1 << 20

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: A-Z as a-z, letters, digits and bytes beyond ASCII as they are, and all else a space.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

PASSAGES = "array<struct<first_word:long,last_word:long,start:long,end:long>>"


def normalised_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, in lower case as far as ASCII goes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def passage_automaton(items: list[tuple[str, str]], window_words: int) -> ahocorasick.Automaton:
    """An automaton over the windows of all ``(item_id, text)``; values: words, item ids.

    Bytes are read as Latin-1 so that one character stands for each byte.
    """
    windows: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normalised_words(text)
        size = min(window_words, len(words))
        for start in range(len(words) - size + 1) if words else ():
            key = b" ".join([b"", *words[start:start + size], b""]).decode("latin-1")
            windows.setdefault(key, (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, (size, ids) in windows.items():
        automaton.add_word(key, (size, tuple(ids)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[dict], list[str]]:
    """Number of words of ``text``, the passages found in it, and their items."""
    words = normalised_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    line = b" ".join([b"", *words, b""])
    found = list(automaton.iter(line.decode("latin-1")))
    if not found:
        return len(words), [], []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    hit, items = np.zeros(len(words) + 2, np.int8), set()
    for end, (size, ids) in found:
        last = int(np.searchsorted(spaces, end))
        hit[last - size + 1:last + 1] = 1
        items.update(ids)
    edges, at = np.flatnonzero(np.diff(hit)).tolist(), [m.span() for m in WORD.finditer(text)]
    passages = [{"first_word": a, "last_word": b - 1, "start": at[a][0], "end": at[b - 1][1]}
                for a, b in zip(edges[::2], edges[1::2])]
    return len(words), passages, sorted(items)


def join_passages(passages: list) -> list[dict]:
    """Passages in order, with those that touch or overlap joined into one."""
    joined: list[dict] = []
    for p in sorted(({k: p[k] for k in ("first_word", "last_word", "start", "end")} for p in passages),
                    key=lambda p: p["first_word"]):
        if joined and p["first_word"] <= joined[-1]["last_word"] + 1:
            joined[-1] |= {k: max(p[k], joined[-1][k]) for k in ("last_word", "end")}
        else:
            joined.append(p)
    return joined


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark items occur in every document.

    Returns one row per document: ``doc_id, n_words, passages, items``. A passage has its
    first and last word, counted from 0, and its start and end (exclusive) in characters of
    the original text; ``items`` are the identifiers found, in order. An item shorter than a window
    is found as a whole; one without words, or with null text, never is. A null or empty
    document has no words. Repeated rows each come back, repeated items count once, and
    an empty benchmark hits nothing.

    The benchmark is read in shares of at most about ``AUTOMATON_BYTES``; each has its own
    automaton, and a benchmark of more than one share takes as many scans.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares, context = -(-size // AUTOMATON_BYTES) or 1, docs.sparkSession.sparkContext
    texts = documents(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))

    def scanned(share: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).collect()
        automaton = context.broadcast(passage_automaton([tuple(r) for r in rows], window_words))

        @F.pandas_udf(f"n_words long, passages {PASSAGES}, items array<string>")
        def find(column: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([scan(automaton.value, t) for t in column],
                                columns=["n_words", "passages", "items"])

        return texts.select("doc_id", "text_key", find("text").alias("found"))\
            .select("doc_id", "text_key", "found.*")

    found = scanned(0)
    if shares > 1:
        found = _merge_shares([found, *[scanned(k) for k in range(1, shares)]])
    return found.drop("text_key")


def _merge_shares(scans: list[DataFrame]) -> DataFrame:
    """One row per document row, from its results for each share of the benchmark."""
    joined = F.pandas_udf(lambda column: column.map(join_passages), PASSAGES)
    return (reduce(DataFrame.unionAll, scans).groupBy("doc_id", "text_key")
            .agg(F.first("n_words").alias("n_words"),
                 joined(F.flatten(F.collect_list("passages"))).alias("passages"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                 F.expr(f"count(*) div {len(scans)}").cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .drop("copy", "copies"))


def benchmark_decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents of ``documents`` hold passages of ``benchmark``."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("items") > 0).alias("contaminated"))
