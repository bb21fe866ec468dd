"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``. Cut into ``max_bits + 2`` blocks, two such fingerprints agree in at least
two whole blocks, so those that share some pair of blocks meet in a bucket. A bucket
stores its fingerprints vertically: one long integer per bit position, one binary digit
per fingerprint. One fingerprint is then compared with all others at once: each plane is
XORed with its bit and added to carry-save counters, and the comparison ends as soon as
every other fingerprint is out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import connected_components, documents, read_table, run_folder, stage

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Buckets with more fingerprints are compared in cells of two shares, in many tasks.
CELL_SHARE = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned integer.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.
    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):  # very long texts in steps, to bound memory
        columns = [words[start + k:min(start + (1 << 16), n) + k] for k in range(shingle_words)]
        shingles = zip(*columns) if len(words) >= shingle_words else [words]
        hashes = np.array([digest(b" ".join(s), 42) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def bit_planes(values: np.ndarray) -> list[int]:
    """Per bit position, the bits of all ``values`` as one long integer."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def within_radius(planes: list[int], value: int, wanted: int, radius: int) -> int:
    """Which of the ``wanted`` fingerprints differ from ``value`` in at most ``radius`` bits.

    Counter ``k`` holds bit ``k`` of every distance so far; a carry adds to the next one.
    The counters start so that the last carry comes at distance ``radius + 1``.
    """
    width = (radius + 1).bit_length()
    head_start = (1 << width) - (radius + 1)
    counters = [wanted if head_start >> k & 1 else 0 for k in range(width)]
    near = wanted
    for position, plane in enumerate(planes):
        carry = (near & ~plane) if value >> position & 1 else (near & plane)
        for k in range(width):
            if not carry:
                break
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        near &= ~carry
        if not near:
            break
    return near


def link_near(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A spanning tree of links for each set of fingerprints connected within ``radius``."""
    planes, unseen, numbers = bit_planes(values), (1 << len(values)) - 1, values.tolist()
    while unseen:
        first = (unseen & -unseen).bit_length() - 1
        unseen &= ~(1 << first)
        queue = [first]
        while queue and unseen:
            at = queue.pop()
            near = within_radius(planes, numbers[at], unseen, radius)
            unseen &= ~near
            while near:
                other = (near & -near).bit_length() - 1
                near &= near - 1
                queue.append(other)
                yield numbers[at], numbers[other]


def _links_of_sorted(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of a partition that is sorted by bucket."""
    held, columns = None, ["band", "bucket", "cell"]
    signed = lambda pairs: pd.DataFrame(np.array(pairs, np.uint64).astype(np.int64).reshape(-1, 2),
                                        columns=["a", "b"])

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = pdf[columns].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ends, values = np.r_[starts[1:], len(pdf)], pdf["fingerprint"].to_numpy().astype(np.uint64)
        several = ends - starts > 1
        return signed([pair for s, e in zip(starts[several], ends[several])
                       for pair in link_near(values[s:e], radius)])

    for pdf in batches:
        if not len(pdf):
            continue
        pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        keys = pdf[columns].to_numpy()
        tail = int((keys == keys[-1]).all(axis=1)[::-1].argmin())  # 0: the bucket fills all of it
        cut = len(pdf) - tail if tail else 0
        if cut:
            yield links(pdf.iloc[:cut])
        held = pdf.iloc[cut:]
    if held is not None:
        yield links(held)


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Within a bucket they form a tree, so a dense group gives as many links as it has members.
    """
    edges = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = [x | y for x, y in combinations(masks, 2)]
    as_long = lambda v: F.lit(v - (1 << 64) if v >> 63 else v)
    banded = fingerprints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(as_long(k)) for k in keys])).alias("band", "bucket"))
    shares = (banded.groupBy("band", "bucket").agg(F.count("*").alias("n"))
              .where(F.col("n") > CELL_SHARE)
              .withColumn("shares", F.ceil(F.col("n") / CELL_SHARE).cast("int")).drop("n"))
    share = F.pmod(F.xxhash64("fingerprint", "band"), "shares").cast("int")
    cells = F.when(F.col("shares").isNull(), F.array(F.lit(-1).cast("long")))\
        .otherwise(F.transform(
            F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda k: k != share),
            lambda k: F.least(k, share).cast("long") * (1 << 31) + F.greatest(k, share)))
    dealt = (banded.join(shares, ["band", "bucket"], "left")
             .select("band", "bucket", F.explode(cells).alias("cell"), "fingerprint")
             .repartition("band", "bucket", "cell")
             .sortWithinPartitions("band", "bucket", "cell"))
    return dealt.mapInPandas(lambda batches: _links_of_sorted(batches, max_bits), "a long, b long")


def simhash_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the smallest identifier it is linked to.

    Returns ``doc_id, fingerprint, component_id``; the fingerprint is 16 hexadecimal digits
    and links pass on through other documents. Null and empty texts have fingerprint zero,
    linked like any other. Repeated rows each come back. A row without identifier takes part,
    but only a group of such rows has a null ``component_id``. An empty table gives no rows.
    ``folder`` receives intermediate tables.
    """
    @F.pandas_udf("long")
    def signed_fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
                         .astype(np.int64))

    prints = stage(documents(docs, id_col, text_col)
                   .select("doc_id", signed_fingerprint("text").alias("fingerprint")),
                   f"{folder}/fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                    f"{folder}/classes")
    linked = connected_components(docs.sparkSession, near_fingerprints(classes, max_bits), folder)
    grouped = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")\
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(answers, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate documents of ``documents``."""
    return simhash_duplicates(read_table(spark, folder, "documents"),
                              run_folder(spark, "simhash-duplicates"))
