"""Column expressions that clean and compare export text.

Everything here is a native Spark expression, so it stays inside whole-stage
codegen; nothing calls back into Python per row. The hot functions avoid
regular expressions: trimming is ``btrim`` over an explicit character set and
label normalisation is one ``translate`` plus a collapse of repeated spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the White_Space property
# plus the information separators U+001C..U+001F. Written as an explicit class
# so the same pattern means the same thing in every regex engine.
WS_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WS_CLASS = "[^" + WS_CLASS[1:]
# The same 29 characters as a plain string, in code-point order.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
            "\u2028\u2029\u202f\u205f\u3000")
_WS_AS_SPACE = " " * len(WS_CHARS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Null becomes ''; Unicode white space is stripped from both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WS_CHARS))


def spaces_for_ws(c) -> Column:
    """Every white-space character replaced by a plain space."""
    return F.translate(_col(c), WS_CHARS, _WS_AS_SPACE)


def collapse_spaces(c) -> Column:
    """Runs of plain spaces become one space; both ends are stripped."""
    return F.btrim(F.regexp_replace(_col(c), "  +", " "), F.lit(" "))


def collapse_ws(c) -> Column:
    """Each run of white space becomes one space; both ends are stripped."""
    return collapse_spaces(spaces_for_ws(c))


def normalize_label(c, quotes_as_space: bool = True) -> Column:
    """Comparable label: lower case, brackets deleted, ``_ - " '`` as spaces.

    With ``quotes_as_space=False`` quotes are kept, which is how the batch
    layout normalises payment text. One ``translate`` turns the separators and
    all white space into spaces and deletes the brackets (characters past the
    end of the replacement string are deleted).
    """
    spaced = "_-\"'" if quotes_as_space else "_-"
    matching = spaced + WS_CHARS + "[]"
    s = F.translate(F.lower(F.coalesce(_col(c), F.lit(""))), matching,
                    " " * (len(spaced) + len(WS_CHARS)))
    return collapse_spaces(s)


def is_cod(method_norm) -> Column:
    """Cash on delivery by substring: 'cod' anywhere, or both 'cash' and 'delivery'."""
    m = _col(method_norm)
    return m.contains("cod") | (m.contains("cash") & m.contains("delivery"))


_WORD_EDGE_L = r"(^|[^\p{L}\p{Nd}])"
_WORD_EDGE_R = r"([^\p{L}\p{Nd}]|$)"


def _has_word(c: Column, word: str) -> Column:
    return c.rlike(_WORD_EDGE_L + word + _WORD_EDGE_R)


def is_cod_whole_word(method_norm) -> Column:
    """Cash on delivery by whole words: the word 'cod', or words 'cash' and 'delivery'."""
    m = _col(method_norm)
    return _has_word(m, "cod") | (_has_word(m, "cash") & _has_word(m, "delivery"))


def shape_of(c) -> Column:
    """Text shape: ASCII digits become '9' and ASCII letters 'a'."""
    s = _col(c)
    return F.regexp_replace(F.regexp_replace(s, "[0-9]", "9"), "[A-Za-z]", "a")
