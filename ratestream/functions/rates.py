"""Rate text to a 32-bit float."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, optionally signed: 1, 1.5, .5, 5., 2.1e-05.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The special values, in any case and optionally signed.
NAN_PATTERN = r"^[+-]?nan$"
INFINITY_PATTERN = r"^[+-]?infinity$"


def float_rate(rate: Column) -> Column:
    """The rate text as the nearest 32-bit float, or null for junk.

    Blanks around the text are ignored. Decimal and scientific numbers are
    rounded once to the nearest float, so ``16777217`` gives ``16777216`` and
    ``1e39`` overflows to infinity. ``NaN`` and ``Infinity`` are accepted in
    any case with a sign. Anything else (``n/a``, ``1,5``, ``0x1F``, digits of
    other scripts, Java suffixes such as ``1.5f``) is null, never an error.
    """
    text = F.trim(rate)
    lowered = F.lower(text)
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))
        .when(lowered.rlike(NAN_PATTERN), F.lit(float("nan")).cast("float"))
        .when(lowered.rlike(INFINITY_PATTERN), text.try_cast("float"))
    )
