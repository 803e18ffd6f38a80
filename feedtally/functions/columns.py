"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number as the feeds write it: optional sign, digits, optional
#: point with digits. Checked after trimming blanks.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: A whole number: optional minus sign and digits (no blanks, no plus sign).
INTEGER_TEXT = r"^-?[0-9]+\z"
#: Digits only, the form of the numeric fields of the IP range file.
DIGITS_TEXT = r"^[0-9]+\z"
#: One group of decimal digits worth 0 to 255 (leading zeros allowed).
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: A dotted IPv4 address whose four numbers are each 0 to 255.
IPV4_TEXT = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
#: A leading year-month-day with one- or two-digit month and day, followed by
#: the end of the text or a blank.
LOOSE_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( |\z)"
#: Seventeen digits: yyyyMMddHHmmssSSS.
MILLIS_TEXT = r"^[0-9]{17}\z"

IPV4_MAX = 4294967295


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(c: Column | str, sep_regex: str, i: int) -> Column:
    """Field ``i`` (from 0) of ``c`` split on ``sep_regex``; NULL past the end."""
    return F.get(F.split(col_of(c), sep_regex, -1), i)


def time_key(c: Column | str, width: int) -> Column:
    """A day, hour or month key taken as a prefix of the text, without parsing."""
    return F.substring(col_of(c), 1, width)


def is_decimal_text(c: Column | str) -> Column:
    return F.coalesce(F.trim(col_of(c)).rlike(DECIMAL_TEXT), F.lit(False))


def to_money(c: Column | str, scale: int = 2) -> Column:
    """Decimal text to DECIMAL(18, scale), rounded half up; NULL when not a decimal."""
    c = col_of(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast(f"decimal(18,{scale})"))


def is_integer_text(c: Column | str) -> Column:
    """True for an optional minus and digits that fit a 64-bit integer."""
    c = col_of(c)
    return F.coalesce(c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull(), F.lit(False))


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to one decimal, from exact integer counts.

    ``floor((2000 * part + whole) / (2 * whole)) / 10`` in 64-bit integers, so
    2 of 3 gives 66.7 and 23 of 80 gives 28.8.
    """
    a = col_of(part).cast("long") * 2000 + col_of(whole).cast("long")
    b = col_of(whole).cast("long") * 2
    tenths = ((a - F.pmod(a, b)) / b).cast("long")
    return (tenths.cast("decimal(20,0)") / 10).cast("decimal(4,1)")


def is_ipv4(c: Column | str) -> Column:
    """Four dot-separated decimal numbers, each 0 to 255 (one anchored regex)."""
    return F.coalesce(col_of(c).rlike(IPV4_TEXT), F.lit(False))


def ip_number(c: Column | str) -> Column:
    """a*16777216 + b*65536 + c*256 + d for a checked dotted quad a.b.c.d."""
    parts = F.split(col_of(c), r"\.", 4)
    a, b, cc, d = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    return F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(cc, 8) + d


def dotted_ip(n: Column | str) -> Column:
    """The dotted form a.b.c.d, without leading zeros, of an IPv4 number."""
    n = col_of(n).cast("long")
    return F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def millis_of_text(c: Column | str) -> Column:
    """Milliseconds since 1970 (UTC) of text starting with yyyyMMddHHmmssSSS.

    NULL when the text is shorter than 17 characters, not digits, or not a real
    date and time.
    """
    head = F.substring(col_of(c), 1, 17)
    seconds = utc_timestamp(F.substring(head, 1, 14), "yyyyMMddHHmmss")
    millis = F.unix_millis(seconds) + F.substring(head, 15, 3).cast("long")
    return F.when(head.rlike(MILLIS_TEXT), millis)


def utc_timestamp(text: Column | str, pattern: str) -> Column:
    """Text in ``pattern`` read as a UTC time, whatever the session time zone.

    NULL when the text does not match or names no real time.
    """
    return F.try_to_timestamp(F.concat(col_of(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """``ts`` cut down to a multiple of ``seconds`` since 1970 (UTC hours, minutes)."""
    us = F.unix_micros(col_of(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_hour_key(ts: Column | str) -> Column:
    """The yyyyMMddHH text of a timestamp's UTC hour."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                            col_of(ts).cast("timestamp_ntz")), "yyyyMMddHH")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(col_of(ts))
    day = 86_400 * 1_000_000
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(day))) / day).cast("int"))


def micros_of(ts: Column | str) -> Column:
    return F.unix_micros(col_of(ts))


def normalized_day(c: Column | str) -> Column:
    """The calendar day of a leading year-month-day, padded or not; NULL if impossible."""
    c = col_of(c)
    y = F.regexp_extract(c, LOOSE_DAY, 1)
    m = F.lpad(F.regexp_extract(c, LOOSE_DAY, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, LOOSE_DAY, 3), 2, "0")
    return F.when(c.rlike(LOOSE_DAY),
                  F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


#: Milliseconds since 1970 of 0001-01-01 and of the end of 9999-12-31 (UTC),
#: the range of calendar dates.
MIN_DATE_MILLIS = -62135596800000
MAX_DATE_MILLIS = 253402300799999


def day_of_epoch_millis(ms: Column | str) -> Column:
    """The UTC date of a count of milliseconds since 1970 (NULL outside years 1-9999)."""
    ms = col_of(ms).cast("long")
    days = ((ms - F.pmod(ms, F.lit(86400000))) / 86400000).cast("int")
    return F.when(ms.between(MIN_DATE_MILLIS, MAX_DATE_MILLIS), F.date_from_unix_date(days))


def tokens_of(c: Column | str) -> Column:
    """Space-separated tokens of a line, as a word count sees them.

    Splits on the single space character only. Empty tokens between spaces
    and at the start are kept, trailing ones dropped; an empty line gives one
    empty token and a line of spaces none.
    """
    c = col_of(c)
    trimmed = F.rtrim(c)
    return F.when((trimmed == "") & (c != ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def space_fields(c: Column | str) -> Column:
    """Fields of a line split on each single space, trailing empty fields dropped."""
    return tokens_of(c)
