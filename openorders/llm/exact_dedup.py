"""Exact deduplication: sorted digest runs merged up a tree.

Every share of the documents becomes a run: its distinct texts in digest order, each with
the identifier to keep and a count. Rounds then merge runs, ``FAN_IN`` at a time, until
one run is left for every range of digests. Equal texts meet as one row per run, never as
one row per document, so a text that a third of all rows carry is as cheap as any other.
On the way back each document reads its answer from its own share's run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table, run_folder, stage

LEAF_RUNS = 256
FAN_IN = 16

#: Rows are one text only if the digest, the length and a second, unrelated hash all agree.
TEXT_KEY = ["text_sha256", "n_bytes", "check"]

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id",
                     text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. ``keep`` says whether the
    ``largest`` or ``smallest`` identifier stays. A null text equals an empty one. Rows
    that repeat both identifier and text each count in ``group_size`` and each come back.
    A null identifier is kept only if its whole group has none. An empty table gives no
    rows. ``folder`` receives the runs.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = F.coalesce("text", F.lit(""))
    signed = stage(documents(docs, id_col, text_col).select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"),
        F.pmod(F.xxhash64(F.lit("run"), "doc_id"), F.lit(LEAF_RUNS)).alias("run")),
        f"{folder}/digests")
    leaves = runs = stage(signed.groupBy("run", *TEXT_KEY)
                          .agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                          f"{folder}/runs-{LEAF_RUNS}", sort_by=["run", *TEXT_KEY])
    left = LEAF_RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        merged = (runs.withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("run", *TEXT_KEY)
                  .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        runs = stage(merged, f"{folder}/runs-{left}", sort_by=["run", *TEXT_KEY])
    answers = leaves.select("run", *TEXT_KEY).join(runs.drop("run"), TEXT_KEY)
    return signed.join(answers, ["run", *TEXT_KEY]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
        "text_sha256")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every document of ``documents`` whose text another document repeats."""
    return exact_duplicates(read_table(spark, folder, "documents"),
                            run_folder(spark, "exact-duplicates"))
