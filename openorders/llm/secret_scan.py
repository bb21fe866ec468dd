"""Secret scanning over a trigram index.

For every rule, the trigrams that any match must hold are derived from its regular
expression, as alternatives of sets. Each batch of documents is indexed: for every trigram
that some rule needs, the documents that hold it. Intersecting these postings leaves the
candidates, on which the expression itself decides. A rule without mandatory trigrams is
tried on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.common import documents, read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; ``accept`` may reject a match, which stays consumed."""
    kind: str
    pattern: str
    accept: Callable[[re.Match], bool] = bool


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/:@]{3,}+@"),
)

RULES = BASE_RULES + MORE_RULES

#: More alternatives than this are not worth telling apart; the part then demands nothing.
MOST_ALTERNATIVES = 64


def mandatory_trigrams(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of trigrams, in lower case, one of which every match holds in full.

    An alternative that is empty means that the rule has to scan everything.
    """
    def strings(tokens) -> list[list[str]]:
        """Alternatives; each is a list of literal stretches in their order."""
        found: list[list[str]] = [[""]]
        for kind, value in tokens:
            if kind is op.LITERAL:
                options = [[chr(value).lower()]]
            elif kind is op.SUBPATTERN:
                options = strings(value[3])
            elif kind is op.BRANCH:
                options = [o for branch in value[1] for o in strings(branch)]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                options = [[""], *strings(value[2])]
            elif kind is op.MAX_REPEAT and value[0] == value[1] == 1:
                options = strings(value[2])
            elif kind is op.AT:
                continue
            else:
                options = [["", ""]]  # something unknown parts the literals around it
            joined = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in found for b in options]
            found = joined if len(joined) <= MOST_ALTERNATIVES else [[*a, ""] for a in found]
        return found

    trigrams = lambda stretches: frozenset(s[k:k + 3] for s in stretches for k in range(len(s) - 2))
    sets = {trigrams(alternative) for alternative in strings(parser.parse(pattern))}
    return frozenset(s for s in sets if not any(other < s for other in sets))


class TrigramIndex:
    """Postings, for the trigrams that rules need, of one batch of texts."""

    def __init__(self, wanted: list[str], texts: list[str]):
        slots = np.zeros(1 << 24, np.uint16)
        codes = [int.from_bytes(t.encode(), "big") for t in wanted]
        slots[codes] = np.arange(1, len(wanted) + 1)
        held: list[list[int]] = [[] for _ in wanted]
        for number, text in enumerate(texts):
            raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8).astype(np.uint32)
            found = slots[(raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]]
            for slot in np.unique(found[found > 0]).tolist():
                held[slot - 1].append(number)
        self.postings = {t: set(rows) for t, rows in zip(wanted, held)}
        self.everything = set(range(len(texts)))

    def candidates(self, query: frozenset[frozenset[str]]) -> set[int]:
        """Texts that hold all trigrams of at least one alternative."""
        return set().union(*(self.everything.intersection(*(self.postings[t] for t in alternative))
                             for alternative in query))


def find_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """The ``(kind, start, end)`` of all secrets in each text, by start, then rule."""
    queries = [mandatory_trigrams(rule.pattern) for rule in rules]
    wanted = sorted({t for query in queries for alternative in query for t in alternative if t.isascii()})
    index, found = TrigramIndex(wanted, texts), [[] for _ in texts]
    for rule, query in zip(rules, queries):
        expression = re.compile(rule.pattern, re.ASCII)
        for number in index.candidates(query):
            found[number] += [(rule.kind, *m.span()) for m in expression.finditer(texts[number])
                              if rule.accept(m)]
    order = {rule.kind: k for k, rule in enumerate(rules)}
    return [sorted(spans, key=lambda s: (s[1], order[s[0]])) for spans in found]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of ``kind, start, end``.

    Offsets count characters; the end is exclusive. Matches of one kind do not overlap, those of
    different kinds may. Null and empty texts have none, repeated rows each come back, and
    an empty table gives no rows.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                          for spans in find_secrets([t or "" for t in texts])], dtype=object)

    return documents(docs, id_col, text_col).select("doc_id", scan("text").alias("secrets"))


def spans_text(spans: str, kinds: tuple[str, ...] | None = None):
    """Column of an array of spans written as ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document of ``documents``."""
    found = secret_spans(read_table(spark, folder, "documents"))
    kinds = tuple(rule.kind for rule in BASE_RULES)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(spans_text("secrets", kinds), 256).alias("base_sha256"),
                        spans_text("secrets").alias("spans"))
