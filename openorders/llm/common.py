"""Shared steps of the corpus operators: input columns, staging and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.sources.sinks import run_folder, stage
from openorders.sources.tables import read_table

__all__ = ["connected_components", "documents", "read_table", "run_folder", "stage"]


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that operators read, as ``doc_id`` and ``text``.

    Other columns are left behind, so none of them can clash with an operator's own.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Smallest node that every linked node can reach, as ``(node, component)``.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter, and a link
    of a node to itself or to null says nothing. Each round first hangs every larger
    neighbour of a node onto the node's smallest neighbour, then does the same with the
    smaller neighbours, until nothing changes; chains shorten by a constant factor each
    round. Only minima are grouped by node, so a node with very many neighbours is
    summed up before the shuffle, and joins may split it. No link reaches Spark's driver,
    and each round is a written table, so a lost executor costs no more than one round.
    """
    edges = stage(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct(), f"{folder}/links-0")
    seen, rounds = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        seen, rounds = state, rounds + 1
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = (both.where("other > node").join(nearest, "node")
                .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        nearest = hung.groupBy("hi").agg(F.min("lo").alias("least"))
        edges = stage(hung.join(nearest, "hi").where("lo <> least")
                      .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                      .union(nearest).distinct(), f"{folder}/links-{rounds}")
