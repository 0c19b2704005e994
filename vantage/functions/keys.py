"""Row-key expressions for cell tables.

Row keys carry the business dimensions as text. Every parser here is a
built-in Spark expression (regular expressions, ``substring_index``,
``translate``), so key handling stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper- and lower-case ASCII letters, position for position; used so that
# "ignoring case" means ASCII case only, as row keys are compared byte-wise.
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Per-minute channel key: <channel>.<yyyy-MM-dd HH:mm>, split at the first dot.
MINUTE_KEY = r"^([^.]+)\.([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9])$"
# Station key: <station>.<yyyy-MM-dd>d or <station>.<lane>.<yyyy-MM-dd>d.
STATION_KEY = r"^([^.]+)\.(?:[^.]+\.)?([0-9]{4}-[0-9]{2}-[0-9]{2})d$"
# Hourly period key: <site>.PERIOD_<yyyyMMddHH>, the tag in any ASCII case.
PERIOD_KEY = r"^([^.]+)\.[Pp][Ee][Rr][Ii][Oo][Dd]_([0-9]{8})([0-9]{2})$"
# Daily visit key: exactly yyyyMMdd.
DAILY_KEY = r"^[0-9]{8}$"
# A day fragment followed by one blank, as in minute keys.
DAY_BLANK_FRAGMENT = r"([0-9]{4}-[0-9]{2}-[0-9]{2}) "


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(col_(c), _ASCII_UPPER, _ASCII_LOWER)


def ascii_lower_text(s: str) -> str:
    return s.translate(str.maketrans(_ASCII_UPPER, _ASCII_LOWER))


def contains_ignore_case(c: Column | str, needle: str) -> Column:
    """True where the text contains ``needle`` ignoring ASCII case (no wildcards)."""
    return ascii_lower(c).contains(ascii_lower_text(needle))


def key_head(c: Column | str) -> Column:
    """Text before the first dot, or the whole key when it has none."""
    return F.substring_index(col_(c), ".", 1)


def key_rest(c: Column | str) -> Column:
    """Text after the first dot, or null when the key has none."""
    c = col_(c)
    pos = F.instr(c, ".")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def parse_date(text: Column, fmt: str) -> Column:
    """The date written in ``text`` with pattern ``fmt``, or null when it is no valid date."""
    return F.try_to_date(text, fmt)


def minute_key_parts(c: Column | str) -> dict[str, Column]:
    """Channel, day (DATE) and minute of a well-formed minute key; nulls otherwise."""
    c = col_(c)
    ok = c.rlike(MINUTE_KEY)
    return {
        "channel": F.when(ok, F.regexp_extract(c, MINUTE_KEY, 1)),
        "day": F.when(ok, parse_date(F.regexp_extract(c, MINUTE_KEY, 2), "yyyy-MM-dd")),
        "hour": F.when(ok, F.regexp_extract(c, MINUTE_KEY, 3).cast("int")),
        "minute": F.when(ok, F.regexp_extract(c, MINUTE_KEY, 4).cast("int")),
    }


def station_key_parts(c: Column | str) -> dict[str, Column]:
    """Station and day (DATE) of a well-formed station key; nulls otherwise."""
    c = col_(c)
    ok = c.rlike(STATION_KEY)
    return {
        "station": F.when(ok, F.regexp_extract(c, STATION_KEY, 1)),
        "day": F.when(ok, parse_date(F.regexp_extract(c, STATION_KEY, 2), "yyyy-MM-dd")),
    }


def period_key_parts(c: Column | str) -> dict[str, Column]:
    """Site, day (DATE) and hour of a well-formed period key; nulls otherwise."""
    c = col_(c)
    hour = F.when(c.rlike(PERIOD_KEY), F.regexp_extract(c, PERIOD_KEY, 3).cast("int"))
    ok = F.coalesce(hour <= 23, F.lit(False))
    return {
        "site": F.when(ok, F.regexp_extract(c, PERIOD_KEY, 1)),
        "day": F.when(ok, parse_date(F.regexp_extract(c, PERIOD_KEY, 2), "yyyyMMdd")),
        "hour": F.when(ok, hour),
    }


def daily_key_day(c: Column | str) -> Column:
    """The day (DATE) of a daily key written exactly yyyyMMdd; null for other keys."""
    c = col_(c)
    return F.when(c.rlike(DAILY_KEY), parse_date(c, "yyyyMMdd"))


def day_blank_fragments(c: Column | str) -> Column:
    """Distinct day texts (yyyy-MM-dd) that occur in the key followed by a blank."""
    return F.array_distinct(F.regexp_extract_all(col_(c), F.lit(DAY_BLANK_FRAGMENT), 1))


def day_key(day: Column | str, pattern: str = "yyyyMMdd", prefix: str = "", suffix: str = "") -> Column:
    """Key text of a day: the date formatted with ``pattern`` between a prefix and a suffix.

    ``day_key("day")`` gives ``20240115``; ``day_key("day", "yyyy-MM-dd", suffix=" ")``
    gives the minute-key fragment ``2024-01-15 ``; ``day_key("day", prefix="PERIOD_")``
    gives the period-key needle.
    """
    return F.concat(F.lit(prefix), F.date_format(col_(day), pattern), F.lit(suffix))


def minute_key_fields(c: Column | str) -> dict[str, Column]:
    """Channel and day text of a key already known to match ``MINUTE_KEY`` (plain substrings)."""
    c = col_(c)
    channel = F.substring_index(c, ".", 1)
    return {"channel": channel, "day_text": F.substring(c, F.length(channel) + 2, 10)}


def station_key_fields(c: Column | str) -> dict[str, Column]:
    """Station and day text of a key already known to match ``STATION_KEY``."""
    c = col_(c)
    return {"station": F.substring_index(c, ".", 1), "day_text": c.substr(F.length(c) - 10, F.lit(10))}


def period_key_fields(c: Column | str) -> dict[str, Column]:
    """Site, day text (yyyyMMdd) and hour of a key already known to match ``PERIOD_KEY``."""
    c = col_(c)
    return {
        "site": F.substring_index(c, ".", 1),
        "day_text": c.substr(F.length(c) - 9, F.lit(8)),
        "hour": c.substr(F.length(c) - 1, F.lit(2)).cast("int"),
    }
