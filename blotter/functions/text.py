"""Small text rules shared by the jobs: labels, flags, type names, decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_label(lat, lon, null_token: str | None = "None") -> Column:
    """'lat,lon' from the two texts, unchanged; a missing side prints as ``null_token``.

    With the default token the label is never null ('41.88,None', 'None,None').
    ``null_token=None`` gives a null label when either side is missing.
    """
    lat, lon = _col(lat), _col(lon)
    if null_token is None:
        return F.concat(lat, F.lit(","), lon)
    token = F.lit(null_token)
    return F.concat(F.coalesce(lat, token), F.lit(","), F.coalesce(lon, token))


def is_true(c) -> Column:
    """True when the flag text is 'true', ignoring case and surrounding spaces."""
    return F.lower(F.trim(_col(c))) == F.lit("true")


def is_false(c) -> Column:
    """True when the flag text is 'false', ignoring case and surrounding spaces."""
    return F.lower(F.trim(_col(c))) == F.lit("false")


def normalize_type(c) -> Column:
    """Crime-type spelling folded to one form: trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def street_of(block) -> Column:
    """Block text after its first space (the house-number prefix removed); null if none."""
    b = _col(block)
    pos = F.instr(b, " ")
    return F.when(pos > 0, F.substring(b, pos + 1, 1 << 30))


def exact_decimal(c, precision: int = 38, scale: int = 12) -> Column:
    """Decimal value of text that is a plain decimal number; null for other text."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def id_order_key(c) -> Column:
    """Sort key for incident IDs: 64-bit integer order first, other text after, by text."""
    c = _col(c)
    as_long = F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))
    return F.struct(as_long.isNull().alias("not_int"), as_long.alias("n"), c.alias("text"))
