"""Clean and pack a corpus: each stage reads what the stage before it kept.

``run`` writes every stage's result as a table and reads it again, so a lost executor or a
stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import read_table, run_folder, stage
from openorders.llm.decontamination import benchmark_hits
from openorders.llm.exact_dedup import exact_duplicates
from openorders.llm.packing import packing_tokenizer, packed_pieces
from openorders.llm.simhash_dedup import simhash_duplicates
from openorders.llm.toxicity import THRESHOLD, learn_lexicon, toxicity_score, training_labels


def _keep(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The documents whose identifier is among ``kept_ids``, one row for each identifier.

    A row without identifier stands for no document that a decision could name, so it stays.
    """
    return (docs.where("doc_id IS NOT NULL").join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon does not find toxic."""
    lexicon = learn_lexicon(docs, training_labels(read_table(spark, folder, "labels")),
                            run_folder(spark, "pipeline-toxicity"))
    return docs.where(toxicity_score(spark, lexicon) < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every set of equal texts."""
    return _keep(docs, exact_duplicates(docs, run_folder(spark, "pipeline-exact")).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with near fingerprints."""
    groups = simhash_duplicates(docs, run_folder(spark, "pipeline-simhash"))
    return _keep(docs, groups.where("doc_id = component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return _keep(docs, hits.where(F.size("items") == 0).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the remaining documents' tokens in training sequences."""
    return packed_pieces(docs, packing_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "pipeline")
    for number, (name, step) in enumerate(STAGES, 1):
        docs = stage(step(spark, docs, folder), f"{out}/{number}-{name.replace(' ', '-')}")
    return docs
