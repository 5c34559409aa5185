"""Column expressions for census text: trimming, label forms, splitting, integer checks.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arboretum.schema import FIELD_SEPARATOR

# Characters U+0000 to U+0020: the control characters and the space.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: str | Column) -> Column:
    """Remove characters U+0000-U+0020 from both ends; NULL stays NULL.

    ``F.trim`` only removes spaces, so tabs, carriage returns and NULs would
    survive it. Trimming a set of characters is slow, so only text that begins
    or ends with one of them is trimmed.
    """
    c = _col(c)
    last_byte = F.substring(c.cast("binary"), -1, 1)
    return F.when((c < F.lit("!")) | (last_byte < F.lit(b"!")), F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)


def drop_one_trailing_period(c: str | Column) -> Column:
    """Remove a single trailing period, as test files end their labels with one."""
    c = _col(c)
    return F.when(c.endswith("."), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def canonical_label(c: str | Column) -> Column:
    """A raw class label trimmed of U+0000-U+0020, then stripped of one trailing period."""
    return drop_one_trailing_period(trim_ctl(c))


def contains_unknown(c: str | Column) -> Column:
    """True when the text holds a question mark anywhere (NULL for NULL)."""
    return F.contains(_col(c), F.lit("?"))


def split_fields(value: str | Column, separator: str = FIELD_SEPARATOR) -> Column:
    """Split a line on the exact separator, discarding trailing empty fields.

    Empty fields inside the line are kept; a line without a separator gives one
    field, and a line made only of separators gives none.
    """
    value = _col(value)
    pattern = _regex_quote(separator)
    body = F.when(value.endswith(separator), F.regexp_replace(value, f"({pattern})+\\z", "")).otherwise(value)
    return F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, pattern))


def is_strict_int(c: str | Column) -> Column:
    """True when the text is an optional sign and ASCII digits within the 32-bit range.

    Spark's own cast is more lenient (it trims spaces and truncates ``3.5``),
    so the pattern check comes first and the cast only guards the range.
    """
    c = _col(c)
    return F.coalesce(c.rlike(_INT_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def md5_bucket(key: str | Column, prefix: str, modulus: int) -> Column:
    """First 8 hex digits of MD5(prefix || key) as an unsigned integer, modulo ``modulus``.

    Depends only on the key and the prefix, never on partitioning or order.
    """
    text = F.concat(F.lit(prefix), _col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def _regex_quote(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
