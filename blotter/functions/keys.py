"""Reading area numbers from text, the two ways the job needs.

The incident side is decoded as the CSV reader decodes an integer field:
strictly.  The lookup side is compared the way a non-ANSI string-to-integer
cast compares it: leniently, keeping the integer part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then ASCII digits, nothing else.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Optional white space, sign, digits, optional '.' and digits, white space.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """Integer value of text that is only an optional sign and digits; else null.

    Spaces, decimal points, letters and values outside 32 bits give null,
    like an IntegerType field of the fixed read schema.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def lenient_int(c) -> Column:
    """Integer part of a decimal number written as text ('08', ' 12 ', '15.0', '+33').

    Anything else (letters, exponents, '.5', empty, overflow) gives null.
    """
    return F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1).try_cast("int")
