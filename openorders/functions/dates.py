"""Day keys and date labels as native column expressions.

Order dates arrive as free text in many layouts. A day key is an ISO day
(``yyyy-MM-dd``), ``Unknown Date`` for a blank, or the cleaned text itself when
no layout accepts it. Each layout is a shape check (a regular expression)
followed by a strict parse with one explicit pattern, so results never depend
on a lenient parser or on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openorders.config import UNKNOWN_DATE
from openorders.functions.text import _col, clean_text, spaces_for_ws

# English three-letter month labels, January first.
MONTH_SHORT_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                      "Sep", "Oct", "Nov", "Dec")

# A trailing time of day: [ T]H:mm[:ss[.f]], optional AM/PM, optional zone.
TRAILING_TIME = (r"[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                 r"( ?[AaPp][Mm])?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$")

_D_M_Y4 = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_D_M_Y2 = r"^([0-9]{1,2}/[0-9]{1,2}/)([0-9]{2})$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Layouts tried, in order, when the first token is not a day-first date:
# (shape gate, strict pattern).
FALLBACK_LAYOUTS = (
    (_ISO, "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (_D_M_Y4, "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (_D_M_Y2, "M/d/yy"),
    (_D_M_Y2, "d/M/yy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "d MMM yyyy"),
    (r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$", "d MMMM yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)


def _layout(s: Column, gate: str, pattern: str) -> Column:
    """The date of ``s`` when its shape passes ``gate`` and it is a real day under ``pattern``.

    Parsing is strict: impossible days give null and month names match in any
    case. A two-digit year always means 20yy.
    """
    text = s
    if pattern.endswith("/yy"):
        text = F.concat(F.regexp_extract(s, gate, 1), F.lit("20"), F.regexp_extract(s, gate, 2))
        pattern = pattern + "yy"
    return F.when(s.rlike(gate), F.try_to_date(text, pattern))


def first_token(cleaned) -> Column:
    """Cleaned text up to its first white space."""
    return F.substring_index(spaces_for_ws(cleaned), " ", 1)


def without_time(cleaned) -> Column:
    """Text without a trailing time of day."""
    return F.regexp_replace(_col(cleaned), TRAILING_TIME, "")


def _parsed(token: Column, bare: Column) -> Column:
    candidates = [_layout(token, _D_M_Y4, "d/M/yyyy")]
    candidates += [_layout(bare, g, p) for g, p in FALLBACK_LAYOUTS]
    return F.coalesce(*candidates)


def _key(cleaned: Column, token: Column, bare: Column, fold_unparsed: bool) -> Column:
    unparsed = F.lit(UNKNOWN_DATE) if fold_unparsed else cleaned
    iso = F.date_format(_parsed(token, bare), "yyyy-MM-dd")
    return F.when(cleaned == "", F.lit(UNKNOWN_DATE)).otherwise(F.coalesce(iso, unparsed))


def parsed_day(cleaned) -> Column:
    """DateType day of already-cleaned date text, or null when no layout accepts it."""
    s = _col(cleaned)
    return _parsed(first_token(s), without_time(s))


def order_day_key(c, fold_unparsed: bool = False) -> Column:
    """Day key of raw order-date text: ISO day, 'Unknown Date' or the cleaned text.

    With ``fold_unparsed`` text that no layout accepts also becomes 'Unknown Date'.
    For whole tables prefer ``with_day_key``, which computes the shared parts once.
    """
    s = clean_text(c)
    return _key(s, first_token(s), without_time(s), fold_unparsed)


def with_day_key(df: DataFrame, source: str, out: str = "day_key",
                 fold_unparsed: bool = False) -> DataFrame:
    """Adds the day key of text column ``source`` as ``out``.

    The cleaned text, its first token and its time-less form are computed once
    per row as columns of their own; every layout then reads those columns
    instead of re-deriving them inside each branch.
    """
    parts = df.withColumn("_date_clean", clean_text(source))
    parts = parts.withColumns({"_date_token": first_token("_date_clean"),
                               "_date_bare": without_time("_date_clean")})
    keyed = parts.withColumn(out, _key(F.col("_date_clean"), F.col("_date_token"),
                                       F.col("_date_bare"), fold_unparsed))
    return keyed.drop("_date_clean", "_date_token", "_date_bare")


def day_of_key(key) -> Column:
    """DateType value of a day key that is ``yyyy-MM-dd`` text naming a real day, else null."""
    return _layout(_col(key), _ISO, "yyyy-MM-dd")


def is_real_day(key) -> Column:
    """True when a day key is ``yyyy-MM-dd`` text naming a real calendar day."""
    return F.coalesce(day_of_key(key).isNotNull(), F.lit(False))


def _month_label(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_SHORT_LABELS]), F.month(d))


def day_label(key) -> Column:
    """Short label: '2026-07-03' gives '03-Jul'; any other key is returned as is."""
    k = _col(key)
    d = day_of_key(k)
    label = F.concat(F.substring(k, 9, 2), F.lit("-"), _month_label(d))
    return F.when(d.isNotNull(), label).otherwise(k)


def day_suffix(day: Column) -> Column:
    """English ordinal suffix for a day of the month."""
    return (F.when(day.between(11, 13), "th").when(day % 10 == 1, "st")
            .when(day % 10 == 2, "nd").when(day % 10 == 3, "rd").otherwise("th"))


def ordinal_date_label(d) -> Column:
    """'23rd Jul -2026' for 2026-07-23."""
    d = _col(d)
    day = F.dayofmonth(d)
    return F.concat(day.cast("string"), day_suffix(day), F.lit(" "), _month_label(d),
                    F.lit(" -"), F.lpad(F.year(d).cast("string"), 4, "0"))


def file_date_stamp(d) -> Column:
    """'04Jun_2026' for 2026-06-04, as used in report file names."""
    d = _col(d)
    return F.concat(F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), _month_label(d),
                    F.lit("_"), F.lpad(F.year(d).cast("string"), 4, "0"))
