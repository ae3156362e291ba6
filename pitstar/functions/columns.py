"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: timestamps are
``TIMESTAMP_NTZ`` values that hold UTC wall-clock time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StringType

# Validity sentinels of the history layer.
EPOCH_TEXT = "1970-01-01 00:00:00"
END_OF_TIME_TEXT = "9999-12-31 23:59:59"
NULL_TOKEN = "_null_"
HASH_SEPARATOR = "|"
ISO_ZONED = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"


def epoch() -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{EPOCH_TEXT}'")


def end_of_time() -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{END_OF_TIME_TEXT}'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds as a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, epoch())


def load_timestamp(load_id: str | Column) -> Column:
    """A load id (epoch seconds as decimal text) as a UTC timestamp.

    The epoch plus ``round(seconds * 1e6)`` microseconds; decimal arithmetic
    keeps every microsecond that a float would lose.
    """
    seconds = _col(load_id).try_cast("decimal(38,9)")
    micros = F.round(seconds * F.lit(1000000)).cast("long")
    return micros_to_ntz(micros)


def iso_timestamp(text: str | Column) -> Column:
    """ISO-8601 text as a UTC ``TIMESTAMP_NTZ``; null when it does not parse.

    ``Z`` and ``+hh:mm`` offsets are converted to UTC, a bare date is midnight
    UTC and a date-time without a zone is read as UTC.  Seconds may be missing;
    fractions are cut to microseconds.
    """
    c = _col(text)
    fmt = F.lit(ISO_ZONED)
    instant = F.coalesce(
        F.try_to_timestamp(c, fmt),
        F.try_to_timestamp(F.concat(c, F.lit("T00:00:00Z")), fmt),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), fmt),
    )
    return micros_to_ntz(F.unix_micros(instant))


def ntz_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a ``TIMESTAMP_NTZ``, zone free."""
    s = _col(ts).cast("string")
    return F.when(F.instr(s, ".") == 0, F.concat(s, F.lit(".000000"))).otherwise(F.rpad(s, 26, "0"))


def time_of_day_text(ts: str | Column) -> Column:
    """``HH:mm:ss`` of a ``TIMESTAMP_NTZ``; fractions are truncated."""
    return F.substring(F.substring_index(_col(ts).cast("string"), " ", -1), 1, 8)


def double_text(c: str | Column) -> Column:
    """Shortest round-trip text of a double, with ``.0`` on whole values.

    Spark prints ``1.0E7`` from 1e7 and ``1.0E-4`` below 1e-3; those are
    rewritten as plain decimals up to 1e16 and down to 1e-4.
    """
    x = _col(c)
    java = x.cast("string")
    plain = F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    in_range = (F.abs(x) >= F.lit(1e-4)) & (F.abs(x) < F.lit(1e16))
    return F.when(java.contains("E") & in_range, plain).otherwise(java)


def value_text(c: str | Column, dtype: DataType) -> Column:
    """Text form of a value for hashing and keys."""
    x = _col(c)
    if isinstance(dtype, StringType):
        return x
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_text(x.cast("double"))
    if isinstance(dtype, BooleanType):
        return F.when(x, F.lit("true")).when(~x, F.lit("false"))
    return x.cast("string")


def record_hash(cols: Sequence[tuple[str, DataType]], null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex SHA-256 of the values as text, joined by ``|``, null as a token."""
    parts = [F.coalesce(value_text(name, dtype), F.lit(null_token)) for name, dtype in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def business_key(cols: Sequence[tuple[str, DataType]]) -> Column:
    """Key columns as text joined by ``|``; null when any part is null."""
    parts: list[Column] = []
    for i, (name, dtype) in enumerate(cols):
        if i:
            parts.append(F.lit(HASH_SEPARATOR))
        parts.append(value_text(name, dtype))
    return F.concat(*parts)


def hook(keyset: str, c: str | Column, dtype: DataType) -> Column:
    """Namespaced key ``<keyset>|<value>``; a null value gives the bare prefix."""
    return F.concat(F.lit(keyset + "|"), F.coalesce(value_text(c, dtype), F.lit("")))


def composite_hook(hooks: Sequence[str | Column]) -> Column:
    """Member hooks joined by ``~`` in declared order."""
    return F.concat_ws("~", *[_col(h) for h in hooks])


def pit_hook(primary: str | Column, valid_from: str | Column) -> Column:
    """``<primary>~epoch__valid_from|<valid_from>``: names one version of a key."""
    return F.concat(_col(primary), F.lit("~epoch__valid_from|"), ntz_text(valid_from))


def snake_case(name: str | Column) -> Column:
    """``CategoryId`` -> ``category_id``: ``_`` before an upper-case letter that
    follows a lower-case letter or digit, then everything lower-cased."""
    return F.lower(F.regexp_replace(_col(name), r"(?<=[\p{Ll}\p{Nd}])(\p{Lu})", "_$1"))


def snake_case_text(name: str) -> str:
    """Python twin of :func:`snake_case` for column lists held on the driver."""
    out = []
    for i, ch in enumerate(name):
        if i and ch.isupper() and (name[i - 1].islower() or name[i - 1].isdigit()):
            out.append("_")
        out.append(ch)
    return "".join(out).lower()


def line_revenue(
    unit_price: str | Column = "unit_price",
    quantity: str | Column = "quantity",
    discount: str | Column = "discount",
    discount_variant: str | Column = "discount__v_double",
) -> Column:
    """``unit_price * quantity * (1 - discount)``; the discount is the whole
    number if set, else its double variant.  A null factor gives null."""
    d = F.coalesce(_col(discount).cast("double"), _col(discount_variant).cast("double"))
    return _col(unit_price).cast("double") * _col(quantity).cast("double") * (F.lit(1.0) - d)


# Parts of the day by six-hour block from midnight.
PARTS_OF_DAY = ["Early Morning", "Morning", "Afternoon", "Evening/Night"]
TIMES_OF_DAY = ["Night", "Morning", "Afternoon", "Evening"]


def hour_part_of_day(hour: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in PARTS_OF_DAY]), (F.floor(hour / 6) + 1).cast("int"))


def hour_time_of_day(hour: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in TIMES_OF_DAY]), (F.floor(hour / 6) + 1).cast("int"))


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive datetime, text or Column.

    Python datetimes would become zone-dependent ``TIMESTAMP`` literals, so
    they travel as text, whose cast to ``TIMESTAMP_NTZ`` is zone free.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
