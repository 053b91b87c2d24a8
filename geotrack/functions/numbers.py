"""Number-to-text and rounding expressions that stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Spark already prints the shortest digits that read back to the same double; only
    its scientific form (``1.0E-4``, ``1.23456789E8``) is rewritten to plain digits,
    always with at least one digit after the point.
    """
    s = c.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, s.substr(F.lit(2), F.lit(1000))).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    pos = F.instr(mant, ".") - 1 + exp
    ndig = F.length(digits)
    plain = (
        F.when(pos <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pos), digits))
        .when(pos >= ndig, F.concat(digits, F.repeat(F.lit("0"), pos - ndig), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), pos), F.lit("."),
                            digits.substr(pos + 1, F.lit(1000))))
    )
    # drop trailing zeros after the point, keeping at least one digit there
    trimmed = F.regexp_replace(plain, r"(\.[0-9]*?[1-9])0+$", "$1")
    trimmed = F.regexp_replace(trimmed, r"\.0+$", ".0")
    out = F.when(neg, F.concat(F.lit("-"), trimmed)).otherwise(trimmed)
    return F.when(F.instr(s, "E") == 0, s).otherwise(out)


def trunc_int(c: Column) -> Column:
    """Integer part toward zero, as an int."""
    return c.cast("long").cast("int")
