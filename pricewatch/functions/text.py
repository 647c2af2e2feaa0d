"""JVM-side Column helpers for cleaning text, dates and prices.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex class that
# both Java and RE2 read the same way.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# English month names and their three-letter abbreviations, in calendar order.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

PRICE = "decimal(18,6)"

# A decimal number written out: optional sign, digits with an optional
# fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def clean_text(c) -> Column:
    """Stripped text, with empty results as null."""
    return blank_to_null(strip_ws(c))


def to_price(c) -> Column:
    """A number (or numeric text) as ``decimal(18,6)``, rounded half up."""
    return F.round(col_of(c).try_cast("decimal(38,24)"), 6).try_cast(PRICE)


def price_text_to_decimal(c) -> Column:
    """Table cell text to a price: ``$``, ``,`` and white space removed, null
    unless what is left is a decimal number."""
    s = F.regexp_replace(col_of(c), rf"[$,]|{WHITE_SPACE}", "")
    return F.when(s.rlike(DECIMAL_TEXT), to_price(s))


def collapse_prices(prices) -> Column:
    """One price gives itself, two give their mean; any other count is null."""
    p = col_of(prices)
    n = F.size(p)
    mean = F.round((F.get(p, 0) + F.get(p, 1)) / F.lit(2), 6).cast(PRICE)
    return F.when(n == 1, F.get(p, 0).cast(PRICE)).when(n == 2, mean)


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _month_number(name: Column) -> Column:
    """1-12 for a full English month name, any case; null otherwise."""
    entries = []
    for i, m in enumerate(MONTHS, start=1):
        entries += [F.lit(m), F.lit(i)]
    return F.try_element_at(F.create_map(*entries), F.lower(name))


def _abbrev_number(name: Column) -> Column:
    entries = []
    for i, m in enumerate(MONTHS, start=1):
        entries += [F.lit(m[:3]), F.lit(i)]
    return F.try_element_at(F.create_map(*entries), F.lower(name))


ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T].*)?$"
SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
SLASH_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
DASH_MON = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
LONG_MONTH = r"^([A-Za-z]+)\s+([0-9]{1,2}),\s*([0-9]{4})$"


def _grp(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i)


def parse_alert_date(c) -> Column:
    """``yyyy-MM-dd`` (a trailing time ignored) or ``M/d/yyyy``; else null."""
    s = col_of(c)
    iso = _ymd(_grp(s, ISO_DATE, 1), _grp(s, ISO_DATE, 2), _grp(s, ISO_DATE, 3))
    us = _ymd(_grp(s, SLASH_DATE, 3), _grp(s, SLASH_DATE, 1), _grp(s, SLASH_DATE, 2))
    return F.when(s.rlike(ISO_DATE), iso).when(s.rlike(SLASH_DATE), us)


def parse_answer_date(c) -> Column:
    """Lenient date of a model answer.

    Tried in order: ``yyyy-MM-dd`` (trailing time ignored), ``M/d/yyyy``,
    ``M/d/yy`` (year 20yy), ``d-MMM-yy``, ``MMMM d, yyyy`` (English names,
    any case) and finally day-first ``d/M/yyyy``.  Partial dates such as
    ``Dec 2024`` or ``Week 50`` stay unparsed (null).
    """
    s = strip_ws(c)
    iso = F.when(
        s.rlike(ISO_DATE), _ymd(_grp(s, ISO_DATE, 1), _grp(s, ISO_DATE, 2), _grp(s, ISO_DATE, 3))
    )
    us = F.when(
        s.rlike(SLASH_DATE),
        _ymd(_grp(s, SLASH_DATE, 3), _grp(s, SLASH_DATE, 1), _grp(s, SLASH_DATE, 2)),
    )
    us_short = F.when(
        s.rlike(SLASH_SHORT),
        _ymd(F.concat(F.lit("20"), _grp(s, SLASH_SHORT, 3)), _grp(s, SLASH_SHORT, 1),
             _grp(s, SLASH_SHORT, 2)),
    )
    dash = F.when(
        s.rlike(DASH_MON),
        _ymd(F.concat(F.lit("20"), _grp(s, DASH_MON, 3)),
             _abbrev_number(_grp(s, DASH_MON, 2)).cast("string"), _grp(s, DASH_MON, 1)),
    )
    long_ = F.when(
        s.rlike(LONG_MONTH),
        _ymd(_grp(s, LONG_MONTH, 3), _month_number(_grp(s, LONG_MONTH, 1)).cast("string"),
             _grp(s, LONG_MONTH, 2)),
    )
    day_first = F.when(
        s.rlike(SLASH_DATE),
        _ymd(_grp(s, SLASH_DATE, 3), _grp(s, SLASH_DATE, 2), _grp(s, SLASH_DATE, 1)),
    )
    return F.coalesce(iso, us, us_short, dash, long_, day_first)


def split_lines(c) -> Column:
    """Lines of a text, breaking at LF, CR LF or CR."""
    return F.split(col_of(c), r"\r\n|\r|\n", -1)


def normalize_lines(c) -> Column:
    """Non-blank lines, each stripped, joined by ``\\n``."""
    lines = F.transform(split_lines(c), lambda x: strip_ws(x))
    return F.array_join(F.filter(lines, lambda x: x != ""), "\n")


def head_tail_lines(c, head: int = 2, tail: int = 1) -> Column:
    """First ``head`` and last ``tail`` lines of a ``\\n``-joined text, each once."""
    lines = F.split(col_of(c), "\n", -1)
    n = F.size(lines)
    kept = F.filter(lines, lambda x, i: (i < head) | (i >= n - tail))
    return F.when(col_of(c) == "", F.lit("")).otherwise(F.array_join(kept, "\n"))
