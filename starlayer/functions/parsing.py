"""Tolerant text-to-value parsing.

Raw exports hold every value as text. A value that does not parse becomes NULL and the row is kept;
nothing here raises, whatever the session's ANSI setting. Each parser first checks the text against a
strict pattern and only then casts with ``try_cast``, so the accepted forms are exactly those below and
do not depend on the Spark version's cast leniency (Spark would otherwise read ``'2021'`` as a
timestamp or ``'0x1p3'`` as a double).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions._col import as_col

# An ISO date, or a date and a time separated by a space or 'T'; seconds and a fraction optional.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?\z"

# Optional sign, digits, then an optional fraction that is cut off.
INT_PATTERN = r"\A([+-]?[0-9]+)([.][0-9]+)?\z"

# Decimal or exponent notation, or NaN / Inf / Infinity in any case, with an optional sign.
DOUBLE_PATTERN = r"(?i)\A[+-]?(nan|inf|infinity|([0-9]+([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?)\z"


def parse_timestamp(c: "Column | str") -> Column:
    """Text to ``timestamp_ntz``: NULL unless an ISO date or date-time naming a real calendar time.

    Wall-clock values are kept as written, with no zone, so the result is the same on every host.
    """
    t = F.trim(as_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_int(c: "Column | str") -> Column:
    """Text to 32-bit int, fraction cut off (``'4.0'`` -> 4, ``'750.5'`` -> 750); NULL otherwise."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(INT_PATTERN), F.regexp_extract(t, INT_PATTERN, 1).try_cast("int"))


def parse_double(c: "Column | str") -> Column:
    """Text to double; decimal or exponent text, NaN or Infinity; NULL otherwise (``'12,50'``)."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))
