"""Account scoping: which account codes a line belongs to.

A line belongs to account ``A`` when its upper-cased account text contains ``A``
anywhere, so ``th-kxr01`` and ``KXR01 `` both belong to ``KXR01`` and a line can
belong to several accounts.

The codes come from the recipients table, which has one row per account and does
not grow with the exports. They are gathered into one array by a scalar subquery
and matched inside the scan stage. Blank codes belong to no account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_account_column(columns, candidates) -> str | None:
    """Leftmost column whose trimmed, lower-cased name is an account candidate."""
    for name in columns:
        if name.strip().lower() in candidates:
            return name
    return None


def filter_account(lines: DataFrame, account: str | None, account_col: str) -> DataFrame:
    """Lines whose upper-cased account text contains the requested code; all when None."""
    if account is None:
        return lines
    return lines.where(F.upper(F.col(account_col)).contains(account.upper()))


def _with_matching_codes(lines: DataFrame, codes: DataFrame, account_col: str) -> DataFrame:
    """Adds ``_scopes``: the codes contained in the line's account text, in order."""
    code = F.upper("account")
    listed = codes.where(code != "").agg(F.array_sort(F.collect_set(code)).alias("codes"))
    text = F.upper(F.coalesce(F.col(account_col), F.lit("")))
    return (lines.withColumn("_codes", listed.scalar())
            .withColumn("_scopes", F.filter("_codes", lambda c: text.contains(c))).drop("_codes"))


def with_scopes(lines: DataFrame, codes: DataFrame, account_col: str,
                all_label: str | None = None) -> DataFrame:
    """One row per (line, scope): each account code the line belongs to.

    With ``all_label`` every line also appears once under that label, which gives
    'all accounts' and per-account figures from one pass over the lines.
    """
    scopes = F.col("_scopes")
    if all_label is not None:
        scopes = F.concat(F.array(F.lit(all_label)), scopes)
    return (_with_matching_codes(lines, codes, account_col)
            .withColumn("scope", F.explode(scopes)).drop("_scopes"))


def belongs_to_any(lines: DataFrame, codes: DataFrame, account_col: str) -> DataFrame:
    """Adds ``has_account``: the line's account text contains at least one code."""
    return (_with_matching_codes(lines, codes, account_col)
            .withColumn("has_account", F.size("_scopes") > 0).drop("_scopes"))
