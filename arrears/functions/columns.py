"""Scalar column expressions used across the jobs.

All are built-in Spark expressions (no Python UDFs), so they stay inside
whole-stage codegen. ``try_*`` variants keep ANSI mode on while tolerating the
dirty values the sources carry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def digits_only(col) -> Column:
    """Keep only ASCII digits; NULL becomes the empty string."""
    return F.regexp_replace(F.coalesce(_c(col), F.lit("")), r"[^0-9]", "")


def tax_id_key(col) -> Column:
    """Digits-only tax id for joining; an empty digit string becomes NULL and matches nothing."""
    return F.nullif(digits_only(col), F.lit(""))


def padded_tax_id(col) -> Column:
    """Digits-only tax id with the leading zeros of its 11 digits; NULL without digits."""
    digits = tax_id_key(col)
    return F.when(F.length(digits) < 11, F.lpad(digits, 11, "0")).otherwise(digits)


def full_phone(ddd, numero) -> Column:
    """Area code followed by number; NULL when either part is NULL."""
    return F.concat(_c(ddd), _c(numero))


def byte_length(col) -> Column:
    return F.octet_length(_c(col))


def first_digit(col) -> Column:
    """First character read as a number; a letter gives NULL, never an error."""
    return F.left(_c(col), F.lit(1)).try_cast("int")


def valid_phone(ddd, numero, policy: str) -> Column:
    """Phone policies: ``min8`` number >= 8 bytes, ``min11`` area code plus number
    >= 11 bytes, ``mobile`` exactly 11 bytes with the number starting with 6-9."""
    phone = full_phone(ddd, numero)
    if policy == "min8":
        return byte_length(numero) >= 8
    if policy == "min11":
        return byte_length(phone) >= 11
    if policy == "mobile":
        lead = first_digit(numero)
        return (byte_length(phone) == 11) & F.coalesce(lead.between(6, 9), F.lit(False))
    raise ValueError(f"unknown phone policy {policy!r}")


def phone_type(phone) -> Column:
    """FIXO for 10 bytes, CELULAR for 11, else NULL."""
    n = byte_length(phone)
    return F.when(n == 10, "FIXO").when(n == 11, "CELULAR")


def name_with_step(name, step) -> Column:
    """``name`` followed by a space and ``step`` when both are present, else ``name`` alone."""
    n, st = _c(name), _c(step)
    return F.when(n.isNotNull() & st.isNotNull(), F.concat(n, F.lit(" "), st)).otherwise(n)


def flatten_newlines(col) -> Column:
    """CRLF, lone LF and lone CR each become one space."""
    return F.regexp_replace(_c(col), "\r\n|\r|\n", " ")


def squeeze_spaces(col) -> Column:
    """Trim and reduce runs of white space to one space."""
    return F.regexp_replace(F.trim(F.regexp_replace(_c(col), r"\s+", " ")), r"^ | $", "")


def trim_ws(col) -> Column:
    """Trim every kind of surrounding white space."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def parse_decimal_br(col, precision: int = 18, scale: int = 2) -> Column:
    """Read text as a decimal with a comma counting as the decimal point; NULL when unreadable."""
    text = F.replace(_c(col), F.lit(","), F.lit("."))
    return text.try_cast(f"decimal(38,10)").try_cast(f"decimal({precision},{scale})")


def money_br(col) -> Column:
    """Two decimals rounded half up, decimal comma, no grouping: 1234.565 -> 1234,57."""
    value = F.round(_c(col).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.replace(value.cast("string"), F.lit("."), F.lit(","))


def safe_divide(total, n, precision: int = 22, scale: int = 6) -> Column:
    """``total / n`` rounded half up to ``scale``; NULL when ``n`` is 0 or NULL."""
    return F.try_divide(_c(total), _c(n)).cast(f"decimal({precision},{scale})")


def lenient_cast(col, to: str) -> Column:
    """Cast that yields NULL instead of failing on an unreadable value (e.g. a padded or hyphenated number)."""
    return _c(col).try_cast(to)


def flag(cond: Column, yes="SIM", no="NAO") -> Column:
    """``yes`` when the condition holds, else ``no``; a NULL condition takes ``no``."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


# Payment date stored for an instalment that is still unpaid.
UNPAID_SENTINEL = dt.date(1, 1, 1)


def is_unpaid(paid_on) -> Column:
    """An instalment is unpaid when its payment date is the sentinel; NULL is not unpaid."""
    return F.coalesce(_c(paid_on) == date_lit(UNPAID_SENTINEL), F.lit(False))


def active_or_returned(active, returned_at, as_of: dt.date) -> Column:
    """In stock: active, or taken back on the run date."""
    return F.coalesce(_c(active) == 1, F.lit(False)) | F.coalesce(within_days(returned_at, as_of, 0, 0), F.lit(False))


def date_lit(d: dt.date) -> Column:
    """A date literal; built from ISO text so that year-1 sentinels survive."""
    return F.lit(d.isoformat()).cast("date")


def ts_lit(value) -> Column:
    """A timezone-free timestamp literal from a date or datetime."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return date_lit(value).cast("timestamp_ntz")


def within_days(col, as_of: dt.date, lo: int, hi: int, is_timestamp: bool = True) -> Column:
    """Inclusive calendar-day window ``as_of+lo .. as_of+hi`` as a half-open range,
    which the Parquet scan can push down."""
    start = as_of + dt.timedelta(days=lo)
    stop = as_of + dt.timedelta(days=hi + 1)
    c = _c(col)
    if is_timestamp:
        return (c >= ts_lit(start)) & (c < ts_lit(stop))
    return (c >= date_lit(start)) & (c < date_lit(stop))


def between_times(col, start, end) -> Column:
    """Absolute inclusive range of timestamps."""
    return _c(col).between(ts_lit(start), ts_lit(end))


def dpd_between(due, as_of: dt.date, lo: int, hi: int) -> Column:
    """Days past due in ``lo..hi`` written as a due-date range (pushed down)."""
    return _c(due).between(date_lit(as_of - dt.timedelta(days=hi)), date_lit(as_of - dt.timedelta(days=lo)))


def days_since(col, as_of: dt.date) -> Column:
    """Whole days from the date of ``col`` to ``as_of``."""
    return F.datediff(date_lit(as_of), F.to_date(_c(col)))


def add_days(col, n: int) -> Column:
    return F.date_add(F.to_date(_c(col)), n)


def format_date(col, style: str = "dd/MM/yyyy") -> Column:
    return F.date_format(_c(col), style)


def weekday_pt(col) -> Column:
    """Portuguese short weekday, Monday first."""
    names = F.array(*[F.lit(x) for x in ("seg", "ter", "qua", "qui", "sex", "sab", "dom")])
    return F.element_at(names, F.weekday(_c(col)) + 1)


def week_of_month(col) -> Column:
    """Quarter of the month the day falls in: four equal parts, 1..4."""
    d = _c(col)
    part = F.floor((F.dayofmonth(d) - 1) * 4 / F.dayofmonth(F.last_day(d))) + 1
    return F.least(part, F.lit(4)).cast("int")


def shift_time(col, days=0, hours=0, minutes=0, seconds=0, months=0, years=0) -> Column:
    """Add days..seconds first, then months and years (month ends clamp)."""
    shifted = _c(col) + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds))
    return shifted + F.make_ym_interval(F.lit(years), F.lit(months))


def first_mobile(col) -> Column:
    """First '/'-separated token that is exactly 11 ASCII digits once trimmed."""
    tokens = F.transform(F.split(_c(col), "/"), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    hits = F.filter(tokens, lambda t: t.rlike("^[0-9]{11}$"))
    return F.try_element_at(hits, F.lit(1))


def parse_phone_list(col, n: int = 10) -> Column:
    """Comma-separated phones: digits only, at least 11 digits, first of repeats, at most ``n``."""
    tokens = F.transform(F.split(F.coalesce(_c(col), F.lit("")), ","), lambda t: F.regexp_replace(t, "[^0-9]", ""))
    kept = F.array_distinct(F.filter(tokens, lambda t: F.length(t) >= 11))
    return F.slice(kept, 1, n)


def exclusion_line(key, as_of, mode: str = "A", kind: str = "A", days: int = 0) -> Column:
    """Dialer exclusion line ``mode|kind|<start> 04:00AM|<end> 11:59PM|<key>|ALL``.

    ``as_of`` is a date or a date column; the end day is ``as_of + days``.
    """
    start = date_lit(as_of) if isinstance(as_of, dt.date) else _c(as_of)
    end = F.date_add(start, days)
    return F.concat(
        F.lit(f"{mode}|{kind}|"),
        F.date_format(start, "MMM dd yyyy"),
        F.lit(" 04:00AM|"),
        F.date_format(end, "MMM dd yyyy"),
        F.lit(" 11:59PM|"),
        _c(key).cast("string"),
        F.lit("|ALL"),
    )


def render_template(template: str, placeholder: str, value) -> Column:
    """Fill ``placeholder`` in a fixed template with a column value."""
    return F.replace(F.lit(template), F.lit(placeholder), _c(value))


def csv_field(col) -> Column:
    """One delimited-file field: quoted when it holds ';', '"', CR or LF, inner quotes doubled;
    NULL and empty as nothing."""
    text = F.coalesce(_c(col).cast("string"), F.lit(""))
    needs = text.rlike('[;"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)


def ts_micros(col) -> Column:
    """Microseconds since the epoch of a timezone-free timestamp (for ordering keys)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(col))
