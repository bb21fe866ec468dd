"""The flagged-line model every report builds on.

A line table is any DataFrame holding the five report fields under some column
names. ``flag_lines`` adds the derived columns the rules need, without touching
the source columns, so detail outputs can still show the lines as exported:

- ``order_key``: the raw order number, null read as '' (case, zeros and spaces kept)
- ``store``: the raw store name, null read as ''
- ``status_norm`` / ``method_norm``: normalised payment text
- ``is_cod``: cash on delivery
- ``excluded``: unpaid and not cash on delivery
- ``day_key``: ISO day, 'Unknown Date' or the unparsed text
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openorders.config import DEFAULT, ReportConfig
from openorders.functions.dates import with_day_key
from openorders.functions.text import is_cod, is_cod_whole_word, normalize_label

# Field names of a CSV order export.
EXPORT_FIELDS = {
    "order_number": "order_number",
    "payment_status": "payment_status",
    "payment_method": "payment_methods",
    "store": "nickname",
    "order_date": "ordered_date",
    "account": "merchant_id",
}

# Field names of the conformed line table produced by sources.exports.scan_exports.
CONFORMED_FIELDS = {
    "order_number": "order_number",
    "payment_status": "payment_status",
    "payment_method": "payment_method",
    "store": "store",
    "order_date": "order_date_raw",
    "account": "account",
}

DERIVED_COLUMNS = ("order_key", "store", "status_norm", "method_norm", "is_cod",
                   "excluded", "day_key")


def flag_lines(df: DataFrame, fields: dict | None = None,
               config: ReportConfig = DEFAULT) -> DataFrame:
    """Add the derived rule columns to a line table."""
    f = fields or EXPORT_FIELDS
    status_norm = normalize_label(F.col(f["payment_status"]), config.quotes_as_space)
    method_norm = normalize_label(F.col(f["payment_method"]), config.quotes_as_space)
    cod_test = is_cod_whole_word if config.cod_whole_word else is_cod
    flagged = df.withColumns({
        "order_key": F.coalesce(F.col(f["order_number"]), F.lit("")),
        "store": F.coalesce(F.col(f["store"]), F.lit("")),
        "status_norm": status_norm,
        "method_norm": method_norm,
    })
    flagged = with_day_key(flagged, f["order_date"], "day_key", config.fold_unparsed)
    flagged = flagged.withColumn("is_cod", cod_test(F.col("method_norm")))
    return flagged.withColumn(
        "excluded", (F.col("status_norm") == F.lit(config.excluded_status)) & ~F.col("is_cod"))


def where_derived(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, a test on expensive derived columns.

    A plain ``where`` is pushed below the projection that derives the columns,
    with their whole expressions copied into the filter, so they would be
    computed twice per row. Selecting through a one-element array keeps the
    test above the projection and each derived value is computed once.
    """
    cols = df.columns
    rows = F.filter(F.array(F.struct(*[F.col(f"`{c}`") for c in cols])), lambda r: condition(r))
    return df.select(F.inline(rows)).select(*cols)


def kept_lines(flagged: DataFrame) -> DataFrame:
    """Lines that survive the payment rule."""
    return flagged.where(~F.col("excluded"))
