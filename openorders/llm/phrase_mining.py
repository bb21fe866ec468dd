"""Mining collocations: phrases whose words occur together far more often than apart.

Phrases grow word by word. Only a frequent phrase followed by a frequent word can be a
frequent longer one, so each round puts the frequent phrases so far into double-array
tries and sends them to all tasks. There numpy moves the states of all text positions on
together, one word a round, and counts the words that follow the phrases it accepts; Spark
sums the counts of all shares. Whole texts are read once as words and once as numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from openorders.llm.common import read_table, run_folder, stage

LEAST_COUNT = 30
LONGEST = 4
BEST = 2000
UNKNOWN_LANGUAGE = "und"

#: A phrase goes if a longer one with it has at least this share of its occurrences, in percent.
ABSORBED_PERCENT = 80

#: Characters of text that a task looks at together.
BLOCK_CHARACTERS = 16_000_000

#: Phrases in one trie; more of them take several tries, each with a reading of the numbers.
TRIE_PHRASES = 2_000_000

#: Bytes by kind: part of a word (0), between words (1), between pieces (2).
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: A word's number is read as so many bytes, each a label of the trie.
NUMBER_BYTES = 4


def _split(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in order, and for each whether a new piece starts with it."""
    data = np.frombuffer("\n".join(texts).encode(), np.uint8)
    kinds = KINDS[data]
    inside = kinds == 0
    first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    letters = LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside)[first] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters))
    breaks = np.cumsum(kinds == 2)[first]
    return words.dictionary_encode(), np.diff(breaks, prepend=-1) > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts by language, a bounded number of characters at a time but never a part of a text."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > BLOCK_CHARACTERS:
                yield from waiting.items()
                waiting, size = {}, 0
    yield from waiting.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, texts in _blocks(batches):
        words, _ = _split(texts)
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()),
                                          words.dictionary.cast(pa.string()), pa.array(counts, pa.int64())],
                                         ["lang", "phrase", "n"])


class Trie:
    """A double-array trie: state ``s`` and byte ``b`` lead to ``base[s] + b`` if ``s`` owns that slot.

    The states 1 to ``words`` are the phrases of one word.
    """

    def __init__(self, words: int, phrases: np.ndarray):
        """``phrases`` has a row for each phrase and a column for each of its words' numbers."""
        self.base = np.zeros(max(words, 256) + 1, np.int32)
        self.owner = np.full(len(self.base), -1, np.int32)
        self.free = len(self.base)
        states = phrases[:, 0].astype(np.int64)
        for column in phrases.T[1:]:
            for label in _labels(column):
                edges, edge = np.unique(states << 8 | label, return_inverse=True)
                states = self._place(edges >> 8, edges & 255)[edge]

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """New states for the given edges, which are sorted by parent."""
        room = self.free + 256 * 2 + len(parents) * 2 - len(self.base)
        self.base = np.append(self.base, np.zeros(max(room, 0), np.int32))
        self.owner = np.append(self.owner, np.full(max(room, 0), -1, np.int32))
        slots = np.zeros(len(parents), np.int64)
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        start = self.free
        for k in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            own = slice(starts[k], starts[k] + sizes[k])
            at, tries = start - labels[own.start], 0
            while (self.owner[at + labels[own]] >= 0).any():
                at, tries = at + 1, tries + 1
            if tries > 16:
                start += tries // 2
            if at + 512 > len(self.base):
                self.base = np.append(self.base, np.zeros(len(self.base), np.int32))
                self.owner = np.append(self.owner, np.full(len(self.owner), -1, np.int32))
            slots[own] = at + labels[own]
            self.owner[slots[own]] = parents[own.start]
        single = starts[sizes == 1]
        gaps = np.flatnonzero(self.owner[self.free:] < 0)[:len(single)] + self.free
        slots[single] = gaps
        self.owner[gaps] = parents[single]
        self.base[parents] = slots - labels
        self.free = int(slots.max(initial=self.free - 1)) + 1
        return slots

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; 0 where no phrase goes on like that."""
        for label in _labels(words):
            ahead = self.base[states] + label
            states = np.where(self.owner[ahead] == states, ahead, 0)
        return states


def _labels(words: np.ndarray) -> list[np.ndarray]:
    return [words >> shift & 255 for shift in range(8 * NUMBER_BYTES - 8, -1, -8)]


def _next_words(numbers: np.ndarray, size: int, trie: Trie | None) -> pa.RecordBatch:
    """Phrases of ``size`` words that go on from a phrase of the trie, and how often each occurs."""
    at = np.flatnonzero((numbers[:len(numbers) - size + 1] > 0)) if len(numbers) >= size else np.zeros(0, np.int64)
    states = numbers[at]
    for step in range(1, size - 1):
        states = trie.advance(states, numbers[at + step])
        at, states = at[states > 0], states[states > 0]
    last = numbers[at + size - 1]
    at, states, last = at[last > 0], states[last > 0], last[last > 0]
    _, one, counts = np.unique(states.astype(np.int64) << 32 | last, return_index=True, return_counts=True)
    columns = [numbers[at[one] + k] for k in range(size)]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, counts)],
                                      [*_columns(size), "n"])


def _columns(size: int) -> list[str]:
    return [f"w{k}" for k in range(size)]


def _frequent_phrases(numbers: DataFrame, size: int, known: DataFrame | None, words: int,
                      least: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least`` occurrences; ``known`` has those a word shorter."""
    context, found = numbers.sparkSession.sparkContext, None
    shares = 1 if known is None else max(1, -(-known.count() // TRIE_PHRASES))
    for share in range(shares):
        trie = None if known is None else context.broadcast(Trie(words, known.where(
            F.expr(f"pmod(hash(w0, w1), {shares}) = {share}")).select(_columns(size - 1)).toPandas().to_numpy()))

        def count(batches: Iterator[pa.RecordBatch], trie=trie) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.column("numbers"):
                    yield _next_words(np.frombuffer(block.as_buffer(), np.int32), size, trie and trie.value)

        schema = ", ".join(f"{c} long" for c in (*_columns(size), "n"))
        counted = (numbers.select("numbers").mapInArrow(count, schema).groupBy(_columns(size))
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        found = counted if found is None else found.unionByName(counted)
    return found


def frequent_phrases(docs: DataFrame, folder: str, text_col: str = "text", lang_col: str = "lang",
                     least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``least`` occurrences, and words by language.

    Returns ``(lang, phrase, size, n)`` and ``(lang, n)``. ``folder`` receives the steps.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    words = stage(texts.mapInArrow(_count_words, "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    listed = frequent.select("lang", "phrase").toPandas().sort_values(["lang", "phrase"], ignore_index=True)
    by_lang = {lang: (rows.index[0] + 1, pa.array(rows["phrase"], pa.large_string()))
               for lang, rows in listed.groupby("lang")}
    dictionary = spark.sparkContext.broadcast(by_lang)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            found, starts_piece = _split(block)
            first, known = dictionary.value.get(lang, (1, pa.array([], pa.large_string())))
            codes = pc.fill_null(pc.add(pc.index_in(found.dictionary, value_set=known), int(first)), 0)
            numbers = np.zeros(len(found) + np.count_nonzero(starts_piece), np.int32)
            numbers[np.arange(len(found)) + np.cumsum(starts_piece)] = \
                codes.to_numpy(zero_copy_only=False)[found.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([numbers.tobytes()], pa.binary())], ["numbers"])

    numbers = stage(texts.mapInArrow(number, "numbers binary"), f"{folder}/numbers")

    @F.pandas_udf("lang string, phrase string")
    def spelled(phrase: pd.DataFrame) -> pd.DataFrame:
        langs, starts = list(dictionary.value), [first for first, _ in dictionary.value.values()]
        owner = np.searchsorted(starts, phrase["w0"], side="right") - 1
        texts = [" ".join([dictionary.value[langs[o]][1][w - starts[o]].as_py() for w in row])
                 for o, row in zip(owner, phrase.to_numpy())]
        return pd.DataFrame({"lang": [langs[o] for o in owner], "phrase": texts})

    known, tables = None, [frequent.select("lang", "phrase", F.lit(1).alias("size"), "n")]
    for size in range(2, longest + 1):
        known = stage(_frequent_phrases(numbers, size, known, len(listed), least), f"{folder}/phrases-{size}")
        tables.append(known.select(spelled(F.struct(_columns(size))).alias("spelled"), "n")
                      .select("spelled.*", F.lit(size).alias("size"), "n"))
    phrases = tables[0]
    for table in tables[1:]:
        phrases = phrases.unionByName(table)
    return stage(phrases, f"{folder}/phrases"), totals


def collocations(docs: DataFrame, folder: str, text_col: str = "text", lang_col: str = "lang",
                 least: int = LEAST_COUNT, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of every language, by how much their words belong together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` occurrences of the phrase in ``n``
    words. Of all ways to cut it in two, the one with the lowest score counts; its parts occur
    ``l`` and ``r`` times and the score is two million times ``a / (l + r)``, rounded down. A
    phrase that mostly occurs within a longer one is left out. Words are lower-cased in A-Z and
    stand within one piece between punctuation marks or line ends. A null text has no words and
    a null language is ``und``; repeated rows count each time; equal phrases of different
    languages are different; an empty table gives no rows, and other columns are not read. Texts
    of any length are read whole. ``folder`` receives the steps.
    """
    phrases, totals = frequent_phrases(docs, folder, text_col, lang_col, least, longest)
    listed = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first, count):
        return F.array_join(F.slice("words", first, count), " ")

    cuts = listed.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "n", "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr(  # exact: the product may need more than 64 bits
        "cast(n AS decimal(20,0)) * 2000000 div (cast(l AS decimal(20,0)) + r)"))
    scored = (cuts.groupBy("lang", "phrase", F.col("n").alias("a"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")))

    inner = listed.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = (inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("n").alias("around")))
    absorbed = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * ABSORBED_PERCENT
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of every language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"), run_folder(spark, "collocations"))
