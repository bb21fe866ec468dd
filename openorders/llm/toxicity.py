"""Toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, and digits and signs put
in place of letters, become the letters they stand for. One Aho-Corasick automaton then
finds the lexicon's words and word beginnings. Matches inside an exception phrase do not
count. The weights found, set against the text's length, give the score.

The lexicon starts from common insults and is extended and weighted by labelled documents:
a term's weight is how much more often toxic documents hold it than clean ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table, run_folder, stage

#: Insults that belong to the lexicon whatever the labels say.
INSULTS = ("bastard", "clown", "disgusting", "dumbass", "filth", "fool", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "pervert", "retard", "scum", "stupid", "trash",
           "vermin", "worthless")

#: Harmless phrases around words of the lexicon.
EXCEPTIONS = ("april fool", "clown fish", "fool proof", "jerk chicken", "jerk seasoning", "sore loser",
              "trash bag", "trash bin", "trash can", "trash collection")

#: Letters of other scripts, and the Latin letters they look like.
HOMOGLYPHS = str.maketrans("аеорсухіјѕһԁӏвмнтк" "αεορνικτυ", "aeopcyxijshdlbmhtk" "aeopviktu")

#: Digits and signs that stand for letters within words.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")

SAMPLE_DOCUMENTS = 20_000
MAX_TERMS = 5_000
PREFIX_LETTERS = range(3, 8)
THRESHOLD = 0.7
HELD_OUT_REMAINDER = 1

_FOREIGN = re.compile("[Ͱ-ԯ]")
_DISGUISED = re.compile(r"[\d@$](?:(?<=[^\W\d_].)|(?=[^\W\d_]))")  # beside a letter
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """The words of ``text``, undisguised and in lower case, each with a space before and after."""
    text = (text or "").lower()
    if _FOREIGN.search(text):
        text = text.translate(HOMOGLYPHS)
    text = _DISGUISED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return " ".join(["", *_WORD.findall(text), ""])


def term_candidates(folded: str) -> set[str]:
    """Every word of a folded text, as `` word ``, and its beginnings, as `` wor``."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIX_LETTERS if n <= len(w)}


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms worth matching and their weights, from ``(term, toxic, clean)`` document counts.

    A weight is the logarithm of how much likelier a toxic document is to hold the term.
    Of a word's beginnings the longest that loses none of its finds is taken.
    """
    least = max(3, toxic * 0.003)
    weigh = lambda t, c: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
    found = {term: (t, weigh(t, c)) for term, t, c in counts if t >= least and weigh(t, c) > 2}
    extended = {term.rstrip()[:-1] if term[-1] != " " else term[:-1]
                for term, (t, _) in found.items()
                if t >= 0.9 * found.get(term[:-1], (math.inf, 0))[0]}
    terms: dict[str, float] = {}
    for term in sorted(found, key=len):
        if term not in extended and not any(term[:n] in terms for n in range(4, len(term))):
            terms[term] = found[term][1]
    terms = dict(sorted(terms.items(), key=lambda x: (-x[1] * found[x[0]][0], x[0]))[:MAX_TERMS])
    known = {term: weigh(t, c) for term, t, c in counts}
    for word in INSULTS:
        if not any(f" {word} "[:n] in terms for n in range(4, len(word) + 3)):
            terms[f" {word} "] = max(1.0, known.get(f" {word} ", 2.0))
    return terms


def lexicon_automaton(terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
    automaton = ahocorasick.Automaton()
    for term, weight in terms.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in exceptions:
        automaton.add_word(fold(phrase), (len(fold(phrase)), None))
    automaton.make_automaton()
    return automaton


def length_features(automaton, folded: str) -> tuple[float, float]:
    """Weight of all terms found, and the same for every hundred words, on a log scale."""
    found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    allowed = [(a, b) for a, b, weight in found if weight is None]
    total = sum(weight for a, b, weight in found
                if weight is not None and not any(x <= a and b <= y for x, y in allowed))
    return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 20))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty,
                               x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass
class Lexicon:
    """Weighted terms, and how their weights in a text turn into a probability."""
    terms: dict[str, float]
    coefficients: np.ndarray


def learn_lexicon(docs: DataFrame, labels: DataFrame, folder: str,
                  sample_documents: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """Learn terms and calibration from ``labels(doc_id, toxic)`` of at most about
    ``sample_documents`` documents, picked by a hash of their identifiers.

    Copies would give their words undue support, so of documents that share their least and
    greatest word hash one is used. The sample is dealt into two halves; each is scored with
    the other's terms to calibrate, and the final terms come from both.
    """
    spark = docs.sparkSession
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, sample_documents / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    @F.pandas_udf("folded string, words string")
    def prepare(texts: pd.Series) -> pd.DataFrame:
        folded = [fold(t) for t in texts]
        hashes = [[xxhash.xxh64_intdigest(w) for w in f.split()] or [0] for f in folded]
        return pd.DataFrame({"folded": folded, "words": [f"{min(h):x}-{max(h):x}" for h in hashes]})

    sample = stage(documents(docs).join(picked, "doc_id")
                   .select("doc_id", "toxic", prepare("text").alias("p")).select("doc_id", "toxic", "p.*")
                   .groupBy("words", "toxic").agg(F.min_by("folded", "doc_id").alias("folded"))
                   .withColumn("half", F.pmod(F.xxhash64("words"), F.lit(2)).cast("int")),
                   f"{folder}/sample")

    def counted(toxic: int, wanted: frozenset[str] | None) -> DataFrame:
        """Documents of a kind with each term, per half: ``term, h0, h1``."""
        wanted = spark.sparkContext.broadcast(wanted)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            halves = [Counter(), Counter()]
            for pdf in batches:
                for folded, half in zip(pdf["folded"], pdf["half"]):
                    terms = term_candidates(folded)
                    halves[half].update(terms if wanted.value is None else terms & wanted.value)
            for half, counts in enumerate(halves):
                yield pd.DataFrame({"term": list(counts), "n": list(counts.values())}).assign(half=half)\
                    .astype({"term": object, "n": "int64"})[["term", "half", "n"]]

        per = [F.sum(F.when(F.col("half") == h, F.col("n")).otherwise(0)).alias(f"h{h}") for h in (0, 1)]
        return (sample.where(F.col("toxic") == toxic).select("folded", "half")
                .mapInPandas(count, "term string, half int, n long").groupBy("term").agg(*per))

    in_toxic = {r.term: (r.h0, r.h1) for r in counted(1, None).where("h0 + h1 >= 3").toLocalIterator()}
    in_clean = {r.term: (r.h0, r.h1) for r in counted(0, frozenset(in_toxic)).toLocalIterator()}
    counts = [(t, *n, *in_clean.get(t, (0, 0))) for t, n in in_toxic.items()]
    sizes = {(r.toxic, r.half): r.n for r in sample.groupBy("toxic", "half").agg(F.count("*").alias("n")).collect()}
    size = lambda toxic, *halves: sum(sizes.get((toxic, h), 0) for h in halves)
    halves = [choose_terms([(c[0], c[1 + h], c[3 + h]) for c in counts], size(1, h), size(0, h)) for h in (0, 1)]
    terms = choose_terms([(c[0], c[1] + c[2], c[3] + c[4]) for c in counts], size(1, 0, 1), size(0, 0, 1))
    others = spark.sparkContext.broadcast([lexicon_automaton(halves[1]), lexicon_automaton(halves[0])])

    @F.pandas_udf("found double, density double")
    def measure(folded: pd.Series, half: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([length_features(others.value[h], f) for f, h in zip(folded, half)],
                            columns=["found", "density"])

    measured = np.array(sample.select(measure("folded", "half").alias("m"), "toxic")
                        .select("m.*", "toxic").collect(), float).reshape(-1, 3)
    return Lexicon(terms, fit_logistic(measured[:, :2], measured[:, 2]))


def toxicity_score(spark: SparkSession, lexicon: Lexicon, text_col: str = "text"):
    """The probability, 0 to 1, that a text is toxic, as a column. Null counts as empty."""
    model = spark.sparkContext.broadcast((lexicon_automaton(lexicon.terms), lexicon.coefficients))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton, w = model.value
        x = np.array([length_features(automaton, fold(t)) for t in texts]).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-(w[0] + x @ w[1:]))))

    return score(F.col(text_col).cast("string"))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; those of held-out documents stay unseen."""
    return labels.where(~held_out())


def held_out(id_col: str = "doc_id"):
    """Whether a document is held out for measuring, by a checksum of its identifier."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == HELD_OUT_REMAINDER


def toxicity(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of ``THRESHOLD``. Null, empty and repeated texts are
    scored like any other; an empty table gives no rows. Without labels, or with labels of
    one kind only, the built-in insults alone tell texts apart and scores stay near the
    share of toxic labels.
    """
    lexicon = learn_lexicon(docs, training_labels(labels), folder)
    return (documents(docs).withColumn("score", toxicity_score(docs.sparkSession, lexicon))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents``, learning from ``labels``."""
    return toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                    run_folder(spark, "toxicity"))
