"""Timestamp parsing and arithmetic on zone-less times.

Export dates come as ``M/d/yyyy H:mm`` (24-hour, unpadded) or as ISO ``yyyy-MM-dd HH:mm:ss``.
Both are matched by anchored patterns and assembled with ``try_make_timestamp_ntz``, so the wall
clock is kept exactly, no session time zone is involved, and impossible dates give null instead
of failing the job.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US_MINUTES = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def _parts(text: Column, separators: str) -> list[Column]:
    pieces = F.split(text, separators)
    return [pieces.getItem(i).try_cast("int") for i in range(6)]


def parse_export_timestamp(col: Column) -> Column:
    """Parse export date text into ``timestamp_ntz``; anything unreadable gives null.

    The full pattern is matched first; only then is the text split into its numbers.
    """
    text = col.cast("string")
    m, d, y, hh, mi, _ = _parts(text, "[/ :]")
    us = F.try_make_timestamp_ntz(y, m, d, hh, mi, F.lit(0))
    y2, m2, d2, hh2, mi2, ss2 = _parts(text, "[- :]")
    # make_timestamp reads second 60 as the next minute; the export never means that.
    iso = F.when(ss2 < 60, F.try_make_timestamp_ntz(y2, m2, d2, hh2, mi2, ss2))
    return (F.when(text.rlike(US_MINUTES), us)
            .when(text.rlike(ISO_SECONDS), iso)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def _parse_form(text: Column, form: str) -> Column:
    pieces = re.split("(yyyy|MM?|dd?|HH?|mm|ss)", form)
    digits = {1: "([0-9]{1,2})", 2: "([0-9]{2})", 4: "([0-9]{4})"}
    pattern = "^" + "".join(digits[len(p)] if i % 2 else re.escape(p) for i, p in enumerate(pieces)) + r"\z"
    group = {field[0]: i for i, field in enumerate(pieces[1::2], 1)}

    def part(letter: str, missing: int) -> Column:
        if letter not in group:
            return F.lit(missing)
        return F.regexp_extract(text, pattern, group[letter]).try_cast("int")

    year, second = part("y", 1970), part("s", 0)
    time = F.try_make_timestamp_ntz(year, part("M", 1), part("d", 1), part("H", 0), part("m", 0), second)
    return F.when(text.rlike(pattern) & (year >= 1) & (second < 60), time)


def parse_with_formats(col: Column, formats: list[str]) -> Column:
    """Parse text by the first date form that it fits as a whole and that gives a real time; else null.

    In a form, ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss`` stand for that many digits, and ``M``,
    ``d`` and ``H`` for one or two. Everything else stands for itself.
    """
    text = col.cast("string")
    return F.coalesce(*[_parse_form(text, form) for form in formats])


def _parse(col: Column, formats: list[str] | None) -> Column:
    return parse_with_formats(col, formats) if formats else parse_export_timestamp(col)


def unreadable_dates(df: DataFrame, columns: list[str], formats: list[str] | None = None) -> DataFrame:
    """Every non-null text of the listed columns that is no readable time: _seq, column_name, date_text."""
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("date_text"),
                               _parse(F.col(c), formats).isNull().alias("unreadable")) for c in columns])
    return (df.select("_seq", F.inline(texts)).where("unreadable and date_text is not null")
            .select("_seq", "column_name", "date_text"))


def parse_timestamps(df: DataFrame, columns: list[str], formats: list[str] | None = None,
                     strict: bool = False) -> DataFrame:
    """Replace each listed text column by its parsed ``timestamp_ntz``.

    ``formats`` replaces the two forms of the export. Unreadable text gives null, or with
    ``strict`` fails the job.
    """
    def parsed(name: str) -> Column:
        text = F.col(name)
        time = _parse(text, formats)
        if not strict:
            return time
        problem = F.concat(F.lit(f"{name} holds no readable time: "), text.cast("string"))
        return F.when(text.isNotNull() & time.isNull(), F.raise_error(problem).cast("timestamp_ntz")).otherwise(time)

    return df.withColumns({c: parsed(c) for c in columns})


def partition_keys(ts: Column) -> dict[str, Column]:
    """Year (4 digits), month and day (2 digits, zero-padded) as text; null time gives nulls."""
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    }


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def rebase_to_anchor(df: DataFrame, start: str, end: str, anchor: dt.date) -> DataFrame:
    """Move ``start`` to midnight of ``anchor`` and keep the exact gap to ``end``.

    A null in either input gives a null ``end``; negative gaps stay negative.
    """
    midnight = ntz_literal(dt.datetime.combine(anchor, dt.time()))
    return df.withColumns({
        end: midnight + (F.col(end) - F.col(start)),
        start: midnight,
    })


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / 3.6e9


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional days."""
    return hours_between(start, end) / 24.0
