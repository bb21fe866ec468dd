"""Report settings shared by every job.

All values that decide which lines are kept and how headers are recognised live
here, in one frozen object, so a job can be re-run with a different rule (for
example excluding ``pending`` instead of ``not initiated``) without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The five report fields and their header synonyms, highest priority first.
# A header is compared after normalisation (see functions.text.normalize_label).
FIELD_SYNONYMS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_number", ("order number", "order no", "order no.", "orderno",
                      "document number", "so number", "order id")),
    ("payment_status", ("payment status", "paymentstatus", "pay status")),
    ("payment_method", ("payment method", "payment methods", "payment mode",
                        "paymentmode", "paymenttype", "payment type", "pay method")),
    ("store", ("nickname", "seller nickname", "store nickname", "nickname seller",
               "seller id", "store", "shop", "brand", "channel")),
    ("order_date", ("ordered date", "order date", "orderdate", "order creation date",
                    "created date", "date created", "createdtime", "created time",
                    "date")),
)

# Normalised headers that name a field only if none of its synonyms matches any header.
LAST_RESORT_HEADERS: tuple[tuple[str, str], ...] = (("order_number", "#"),)

REPORT_FIELDS: tuple[str, ...] = tuple(name for name, _ in FIELD_SYNONYMS)

# Header names (trimmed, lower-cased) that identify the account column.
ACCOUNT_HEADER_CANDIDATES: frozenset[str] = frozenset({
    "merchant", "merchantid", "merchant_id", "account", "accountid", "account_id",
    "account_no", "account number", "account name", "account_name", "seller_id",
    "seller_account",
})

# Whole-cell tokens that a pandas-style CSV read turns into missing values.
CSV_NA_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The sixteen source columns of a CSV order export, in file order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "order_id", "order_number", "merchant_id", "nickname", "order_status",
    "payment_status", "payment_methods", "ordered_date", "sku", "product_name",
    "quantity", "unit_price", "item_status", "tracking_no", "carrier", "remark",
)

UNKNOWN_DATE = "Unknown Date"
ALL_ACCOUNTS = "All Accounts"


@dataclass(frozen=True)
class ReportConfig:
    """Rules of one backlog report run.

    excluded_status: normalised payment status that marks an unpaid line.
    quotes_as_space: normalise quotes to spaces (screen report) or keep them
        (batch layout).
    cod_whole_word: match cash on delivery by whole words instead of substrings.
    fold_unparsed: treat unparsed date text as an unknown date.
    title: report title used in labels, subjects and file names.
    """

    excluded_status: str = "not initiated"
    quotes_as_space: bool = True
    cod_whole_word: bool = False
    fold_unparsed: bool = False
    title: str = "Pending Order Report"
    field_synonyms: tuple[tuple[str, tuple[str, ...]], ...] = FIELD_SYNONYMS
    account_candidates: frozenset[str] = field(default=ACCOUNT_HEADER_CANDIDATES)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT = ReportConfig()
