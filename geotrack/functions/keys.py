"""Space-filling-curve keys for sorting and partitioning: geohash, Z2 and XZ2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# the standard geohash base-32 alphabet, in digit order
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(x: Column, y: Column, precision: int = 5) -> Column:
    """Standard geohash of a point: bits alternate longitude first, each halving the range.

    The halving runs as exact binary midpoints, so values on a cell border land on
    the side the definition gives (bit 1 at or above the midpoint).
    """
    bits = 5 * precision
    init = F.struct(F.lit(-180.0).alias("x0"), F.lit(180.0).alias("x1"), F.lit(-90.0).alias("y0"),
                    F.lit(90.0).alias("y1"), F.lit(0).cast("long").alias("code"))

    def step(acc: Column, i: Column) -> Column:
        is_x = (i % 2) == 0
        mid_x = (acc["x0"] + acc["x1"]) / 2
        mid_y = (acc["y0"] + acc["y1"]) / 2
        bit = F.when(is_x, (x >= mid_x).cast("long")).otherwise((y >= mid_y).cast("long"))
        return F.struct(
            F.when(is_x & (bit == 1), mid_x).otherwise(acc["x0"]).alias("x0"),
            F.when(is_x & (bit == 0), mid_x).otherwise(acc["x1"]).alias("x1"),
            F.when(~is_x & (bit == 1), mid_y).otherwise(acc["y0"]).alias("y0"),
            F.when(~is_x & (bit == 0), mid_y).otherwise(acc["y1"]).alias("y1"),
            (acc["code"] * 2 + bit).alias("code"),
        )

    code = F.aggregate(F.sequence(F.lit(0), F.lit(bits - 1)), init, step)["code"]
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = F.transform(F.sequence(F.lit(precision - 1), F.lit(0), F.lit(-1)),
                        lambda k: alphabet.substr((F.floor(code / F.pow(F.lit(32.0), k)) % 32 + 1).cast("int"),
                                                  F.lit(1)))
    return F.when(x.isNotNull() & y.isNotNull(), F.array_join(chars, ""))


def _quantise(v: Column, lo: float, span: float, bits: int) -> Column:
    q = F.floor((v - lo) / span * float(1 << bits))
    return F.least(F.greatest(q, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def _spread(v: Column, bits: int) -> Column:
    """Put bit k of ``v`` at bit 2k."""
    out = F.lit(0).cast("long")
    for k in range(bits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(v, k).bitwiseAND(F.lit(1)), 2 * k))
    return out


def z2_index(x: Column, y: Column, bits: int = 18) -> tuple[Column, Column]:
    """Quantised longitude and latitude cells on a ``2^bits`` grid, clipped to the grid."""
    return _quantise(x, -180.0, 360.0, bits), _quantise(y, -90.0, 180.0, bits)


def z2(x: Column, y: Column, bits: int = 18) -> Column:
    """Z-order key: bit k of the x cell at bit 2k, of the y cell at bit 2k + 1."""
    xi, yi = z2_index(x, y, bits)
    key = _spread(xi, bits).bitwiseOR(F.shiftleft(_spread(yi, bits), 1))
    return F.when(x.isNotNull() & y.isNotNull(), key)


def xz2(xmin: Column, ymin: Column, xmax: Column, ymax: Column, resolution: int = 18) -> Column:
    """XZ-order key of an extent (Böhm, Klump and Kriegel, 1999).

    The extent is normalised to the unit square; its level is the deepest whose
    cells, doubled in size, still cover it; the key numbers the quadrant path to the
    cell holding its lower-left corner in XZ sequence order.
    """
    g = resolution
    nx0 = (xmin + 180.0) / 360.0
    ny0 = (ymin + 90.0) / 180.0
    nx1 = (xmax + 180.0) / 360.0
    ny1 = (ymax + 90.0) / 180.0
    size = F.greatest(nx1 - nx0, ny1 - ny0)
    l1 = F.when(size <= 0, F.lit(g)).otherwise(F.floor(F.log(size) / F.log(F.lit(0.5))).cast("int"))
    w2 = F.pow(F.lit(0.5), l1 + 1)
    fits = (F.floor(nx0 / w2) * w2 + 2 * w2 >= nx1) & (F.floor(ny0 / w2) * w2 + 2 * w2 >= ny1)
    level = F.least(F.lit(g), F.greatest(F.lit(0), F.when(fits, l1 + 1).otherwise(l1)))

    def step(acc: Column, i: Column) -> Column:
        w = F.pow(F.lit(0.5), i + 1)
        qx = (F.floor(nx0 / w) % 2).cast("long")
        qy = (F.floor(ny0 / w) % 2).cast("long")
        quad = qx + 2 * qy
        weight = ((F.pow(F.lit(4.0), F.lit(g) - i) - 1) / 3).cast("long")
        return acc + 1 + quad * weight

    path = F.aggregate(F.sequence(F.lit(0), F.greatest(level - 1, F.lit(0))), F.lit(0).cast("long"), step)
    return F.when(xmin.isNotNull(), F.when(level > 0, path).otherwise(F.lit(0).cast("long")))
