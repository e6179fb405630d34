"""Column expressions shared by the queries: labels, calendar parts, ratios, text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a missing traffic tag. The website report files them under 'Others'.
OTHERS_LABEL = "Others"
# The marketing report shows missing tags as 'Unknown'.
UNKNOWN_LABEL = "Unknown"
# Path separator used when a session's pages are joined in time order (space, arrow, space).
PATH_SEPARATOR = " → "


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- traffic source labels -------------------------------------------------

def others_label(c: str | Column) -> Column:
    """Null, the exact text 'NULL' and the empty string become 'Others'; anything else stays."""
    c = col_(c)
    return F.when(c.isNull() | c.isin("NULL", ""), F.lit(OTHERS_LABEL)).otherwise(c)


def is_null_word(c: str | Column) -> Column:
    """True when the tag is the word NULL in any letter case."""
    return F.upper(col_(c)) == F.lit("NULL")


def unknown_label(c: str | Column) -> Column:
    """Null becomes 'Unknown'; other values, the empty string included, stay as stored."""
    return F.coalesce(col_(c), F.lit(UNKNOWN_LABEL))


def is_attributed(c: str | Column) -> Column:
    """A real tag: not null and not the word NULL in any case."""
    c = col_(c)
    return c.isNotNull() & ~is_null_word(c)


# --- calendar ----------------------------------------------------------------
# Labels are built from year, month, day and weekday numbers, which Spark reads
# from zone-less timestamps without the session time zone; formatting patterns
# would shift wall times that fall in a daylight-saving gap of that zone.

# English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")
# English weekday names, Monday first (ISO weekday 1 to 7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def year_month(ts: str | Column) -> Column:
    ts = col_(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def year_quarter(ts: str | Column) -> Column:
    ts = col_(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def iso_weekday(ts: str | Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(col_(ts)) + 5) % 7 + 1).cast("int")


def month_name(ts: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(col_(ts)))


def weekday_name(ts: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), iso_weekday(ts))


def timestamp_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a zone-less timestamp (fractions of a second dropped)."""
    ts = col_(ts)
    text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))
    return F.when(ts.isNotNull(), text)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds (fractional) from ``start`` to ``end`` of zone-less timestamps.

    Subtracting two zone-less timestamps gives a day-to-second interval that
    never involves the session time zone, so daylight-saving changes of the
    session zone cannot shift a duration. Null when either side is null.
    """
    iv = col_(end) - col_(start)
    return (F.extract(F.lit("DAY"), iv).cast("bigint") * 86400
            + F.extract(F.lit("HOUR"), iv).cast("bigint") * 3600
            + F.extract(F.lit("MINUTE"), iv).cast("bigint") * 60
            + F.extract(F.lit("SECOND"), iv)).cast("double")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``; null when either is null."""
    return seconds_between(start, end) / F.lit(60.0)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / F.lit(86400.0)


# --- ratios --------------------------------------------------------------------

def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; null when den is 0 or null."""
    return F.try_divide(F.lit(100.0) * col_(num).cast("double"), col_(den).cast("double"))


def or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def money(c: str | Column) -> Column:
    """Money column in the shop's decimal(18,2) type."""
    return col_(c).cast("decimal(18,2)")


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast("decimal(18,2)")


def flag_if(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0; a null condition counts as not holding."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


# --- text --------------------------------------------------------------------

def shorten(c: str | Column, width: int = 60) -> Column:
    """Keep texts up to ``width`` characters; longer ones become their first ``width`` plus '...'."""
    c = col_(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def page_of(url: str | Column) -> Column:
    """The page that a URL shows: lower case, without its query string and one trailing slash; '/' stays."""
    return F.regexp_replace(F.substring_index(F.lower(col_(url)), "?", 1), r"(?<=.)/\z", "")


def comma_label(value: Column, places: int = 2) -> Column:
    """``value`` with commas between thousands.

    Rounds by the double's exact binary value, exact ties to the even digit:
    1.005 gives 1.00 (it is stored as a little less) and 3.125 gives 3.12.
    """
    return F.format_number(value, places)


def plain_label(value: Column, places: int = 2) -> Column:
    """``comma_label`` without commas."""
    return F.translate(comma_label(value, places), ",", "")


def short_number_label(value: Column, plain_text: Column) -> Column:
    """Display label: x.xxM from a million, x.xxK from a thousand, else ``plain_text``."""
    return (F.when(value >= 1_000_000, F.concat(plain_label(value / 1_000_000), F.lit("M")))
            .when(value >= 1_000, F.concat(plain_label(value / 1_000), F.lit("K")))
            .otherwise(plain_text))


def quarter_of(ts: str | Column) -> Column:
    """Quarter of the year, 1-4, years pooled."""
    return F.quarter(col_(ts)).cast("int")
