"""Strict, JVM-side parsers for text that arrives from exports and feeds.

A value either matches the whole pattern of its type and converts, or it
becomes NULL. Nothing here raises on bad input, so one malformed line can
never fail a job over billions of good ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a comma-separated line, with the comma before it: a quoted field
# with doubled inner quotes, a quoted field left open until the end of a
# truncated line, or any run of characters without a comma (which keeps a bare
# trailing inch mark such as  Display 27"  intact). Possessive repeats keep the
# match free of recursion, however long a field is.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf',("{_QUOTED}"|"{_QUOTED}$|[^,]*+)'

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE_WITH_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: ?(?:Z|UTC|[+-]\d{2}:?\d{2}))?)?$"
_SPACES = " \t\n\x0b\f\r"
_WHOLE = r"^[+-]?\d+$"
_PLAIN_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    """The text without surrounding white space of any kind."""
    return F.btrim(_col(c), F.lit(_SPACES))


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into an array of unquoted field values.

    An empty line gives an empty array. Quoted fields lose their enclosing
    quotes and have doubled quotes collapsed. Only lines with a quote need the
    regular expression; others are split at their commas, which is cheaper.
    """
    line = _col(line)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1),
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.regexp_extract(f, rf'^"({_QUOTED})"?$', 1), '""', '"'),
        ).otherwise(f),
    )
    plain = F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, ","))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly yyyy-mm-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_int(c: Column | str) -> Column:
    """Optional sign and digits within 32 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_WHOLE), c.try_cast("int"))


def strict_decimal(c: Column | str, type_: str = "double") -> Column:
    """A plain decimal number (no separators, signs of currency or exponent)."""
    c = _col(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(type_))


def parse_iso_date(c: Column | str) -> Column:
    """Trimmed yyyy-mm-dd, optionally followed by a space or T and a time."""
    t = _trimmed(c)
    return F.try_to_date(F.regexp_extract(t, _ISO_DATE_WITH_TIME, 1), "yyyy-MM-dd")


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed optional sign and digits within 32 bits, else NULL."""
    return strict_int(_trimmed(c))


def parse_decimal_text(c: Column | str, type_: str = "decimal(12,2)") -> Column:
    """Trimmed plain decimal text rounded half up into ``type_``, else NULL.

    The text is converted straight to the target decimal, so 12.345 becomes
    12.35 in one exact step; values too wide for the type become NULL.
    """
    return strict_decimal(_trimmed(c), type_)
