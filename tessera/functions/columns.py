"""Scalar column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_is_one(c: Column | str) -> Column:
    """True only when an integer flag equals 1; 0, 2 and null are false."""
    return col_of(c).eqNullSafe(F.lit(1))


def zero_if_null(c: Column | str, dtype=None) -> Column:
    """Replace null by a zero of the column's type (decimal by default)."""
    zero = F.lit(0).cast(dtype or DecimalType(38, 2))
    return F.coalesce(col_of(c), zero)


def date_prefix(c: Column | str) -> Column:
    """First ten characters of a timestamp text; no time zone conversion."""
    return F.substring(col_of(c), 1, 10)


def before_first_comma(c: Column | str) -> Column:
    """Text before the first comma, or the whole text when it has none."""
    return F.substring_index(col_of(c), ",", 1)


def between_first_and_second_comma(c: Column | str) -> Column:
    """Text between the first and second comma (to the end without a second),
    null when there is no comma.  Nothing is trimmed."""
    text = col_of(c)
    return F.get(F.split(text, ",", 3), 1)


def business_date(ts: Column | str, offset_hours: int = 5) -> Column:
    """``yyyy-MM-dd`` of the UTC instant shifted back by ``offset_hours``.

    Computed on the epoch value, so the session time zone does not matter.
    """
    micros = F.unix_micros(col_of(ts)) - F.lit(offset_hours * MICROS_PER_HOUR)
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def epoch_millis_floor(c: Column | str, step_millis: int) -> Column:
    """Start of the ``step_millis`` bucket of an epoch-millisecond value, as a
    timestamp instant (independent of the session time zone)."""
    ms = col_of(c)
    start = ms - F.pmod(ms, F.lit(step_millis))
    return F.timestamp_millis(start)


def url_decode_plus(c: Column | str) -> Column:
    """Decode an object key from an arrival notification: '+' is a space and
    %XX sequences are bytes of UTF-8 text; a bare '%' stays as it is."""
    text = F.replace(col_of(c), F.lit("+"), F.lit(" "))
    # Percent signs that do not start a valid escape are escaped first, so
    # that the decoder leaves them as literal percent signs.
    escaped = F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), text)


# JSON as its standard has it, without the parser's usual limits on long numbers,
# long strings and deep nesting.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1))}


def framed_json(text: Column | str, schema: StructType | None = None) -> Column:
    """A text parsed as the first field of an object, ``{"value": …, "end": 1}``.

    ``value`` is there only with a ``schema``; without one its text is skipped over,
    however deep it is nested.  ``end`` is 1 if the parser came to the end.
    """
    fields = [StructField("value", schema)] if schema else []
    return F.from_json(F.concat(F.lit('{"value":'), col_of(text), F.lit(',"end":1}')),
                       StructType([*fields, StructField("end", IntegerType())]), STRICT_JSON)


def is_json(text: Column | str, framed: Column | None = None) -> Column:
    """Whether a text is exactly one valid JSON value, white space around it
    allowed; false for null.  ``framed`` is its ``framed_json``, if there is one.

    The text is read once as the value of a field and once as the only element of
    an array.  What could follow a value in one place is an error in the other.
    """
    end = framed_json(text)["end"]
    if framed is not None:  # a field that couldn't be converted may have cost the end
        end = F.coalesce(framed["end"], end)
    element = framed_json(F.concat(F.lit("["), col_of(text), F.lit("]")))
    return F.coalesce((end == 1) & (element["end"] == 1), F.lit(False))
