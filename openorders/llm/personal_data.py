"""Personal data: fixed formats first, then identifiers found by their context.

Emails, network addresses, cards and phone numbers follow fixed formats. Those found are the
seeds of a bootstrap: the words before them are patterns, and other tokens with many digits
that follow the same words are candidates. Patterns and tokens form a graph on which Spark
scores both in turns: a pattern is as good as the tokens it leads to, and a token as good as
its best pattern. Tokens after patterns of high confidence are reported as ``identifier``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table, run_folder, stage

#: Possessive forms of the formats: equal matches without repeated attempts on long runs.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[0-9]|[\x20-][0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone")

#: Tokens that may identify somebody: letters, digits and joints, with a digit near the start.
TOKEN = r"(?<![A-Za-z0-9_.@+-])[A-Za-z_-]{0,8}[0-9][A-Za-z0-9_-]{5,}+"

ROUNDS = 3
CONFIDENCE = 0.6
LEAST_SEEDS = 3

SPAN = "struct<kind:string,start:bigint,end:bigint>"


def matches(text: Column, pattern: str, hint: Column) -> Column:
    """All matches as ``start, end, value, before``; ``before`` is the text since the last one.

    Offsets count characters. Only texts for which ``hint`` holds are searched.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr("CAST(array() AS array<struct<start:bigint,end:bigint,value:string,before:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(F.coalesce(part["value"], F.lit("")))
        row = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                       F.right(part["gap"], F.lit(60)).alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["found"])
                        .otherwise(F.concat(state["found"], F.array(row))).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found"))
    return F.when(hint, F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(number), "(?!^)(?!$)"), lambda c, k: c.cast("int") * (1 + k % 2))
    total = F.aggregate(doubled, F.lit(0), lambda t, d: t + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _accepted(kind: str, match: Column) -> Column:
    value = match["value"]
    size = F.length(digits(value))
    return {"email": F.lit(True),
            "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
            "card": size.between(13, 19) & luhn(digits(value)),
            "phone": size.between(9, 15)}[kind]


def clue(before: Column) -> Column:
    """The last word of the text before a match."""
    return F.lower(F.regexp_extract(before, r"(\S+)[^A-Za-z0-9]*$", 1))


def _graph_scores(edges: DataFrame, folder: str) -> DataFrame:
    """Patterns ``(pattern, score, seeds)`` after ``ROUNDS`` turns over ``(pattern, value, seed)``."""
    scored = edges.withColumn("value_score", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("value_score") / (F.count("*") + 1)).alias("score"), F.sum("seed").alias("seeds"))
        if turn == ROUNDS - 1:
            return patterns
        best = scored.select("pattern", "value").join(patterns, "pattern").groupBy("value")\
            .agg(F.max("score").alias("best"))
        scored = stage(edges.join(best, "value").withColumn("value_score", F.greatest(F.col("seed"), "best")),
                       f"{folder}/scores-{turn}").drop("best")
    return patterns


def personal_spans(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``more``, arrays of ``kind, start, end``.

    ``base`` has the fixed formats by kind, then start; ``more`` the identifiers that contexts
    give away. Offsets count characters, ends exclusive. Null and empty texts have none,
    repeated rows each come back, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    has_digit = F.col("text").rlike("[0-9][^a-z]{0,3}[0-9]")
    kinds = {"email": (EMAIL, text.contains("@")), "ip": (IP, has_digit & text.contains(".")),
             "card": (CARD, has_digit), "phone": (PHONE, text.contains("+"))}
    found = documents(docs, id_col, text_col).select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        *[matches(text, pattern, hint).alias(kind) for kind, (pattern, hint) in kinds.items()],
        matches(text, TOKEN, text.rlike("[0-9]")).alias("token"))
    spans = lambda kind: F.transform(
        F.filter(kind, lambda m: _accepted(kind, m)),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    seeds = lambda kind: F.transform(
        F.filter(kind, lambda m: _accepted(kind, m)),
        lambda m: F.struct(clue(m["before"]).alias("pattern"), m["value"].alias("value")))
    scanned = stage(found.select("doc_id", "row", F.concat(*[spans(k) for k in KINDS]).alias("base"),
                                 F.concat(*[seeds(k) for k in KINDS]).alias("seeds"), "token"),
                    f"{folder}/scanned")

    # What only parts the items of a list says nothing about them.
    telling = F.col("pattern").rlike("[^,;|/&]")
    tokens = (scanned.select("row", "base", F.explode("token").alias("t"))
              .where(~F.exists("base", lambda s: (s["start"] < F.col("t.end")) & (F.col("t.start") < s["end"])))
              .select("row", "t.start", "t.end", "t.value", clue(F.col("t.before")).alias("pattern")).where(telling))
    known = scanned.select(F.explode("seeds").alias("s")).select("s.pattern", "s.value").where(telling)
    edges = stage(known.withColumn("seed", F.lit(1)).union(
        tokens.select("pattern", "value", F.lit(0))).groupBy("pattern", "value").agg(F.max("seed").alias("seed")),
        f"{folder}/edges")
    trusted = _graph_scores(edges, folder).where((F.col("score") >= CONFIDENCE) & (F.col("seeds") >= LEAST_SEEDS))
    more = (tokens.join(trusted, "pattern", "left_semi")
            .groupBy("row").agg(F.array_sort(F.collect_list(
                F.struct(F.lit("identifier").alias("kind"), "start", "end"))).alias("more")))
    return scanned.join(more, "row", "left").select(
        "doc_id", "base", F.coalesce("more", F.expr(f"CAST(array() AS array<{SPAN}>)")).alias("more"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document of ``documents``."""
    found = personal_spans(read_table(spark, folder, "documents"), run_folder(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.concat("base", "more")).alias("spans"))
