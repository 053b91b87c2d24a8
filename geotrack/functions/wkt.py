"""WKT and EWKT text to and from the geometry struct, as Spark expressions.

The geometry column is ``struct<kind, srid, parts, error, xmin, ymin, xmax, ymax>``
where ``parts`` is ``array<array<array<struct<x: double, y: double>>>>`` (part, ring,
vertex). Ring 0 of a polygon part is its shell, later rings are holes, and polygon
rings are closed. A point is one part with one ring of one vertex; a line string is
one part with one ring. Unreadable text gives ``error`` and NULL geometry fields.

Validation avoids nested regex repetition (which recurses per match in the JVM on
long texts): every coordinate pair is replaced by a token and the bracket skeleton is
then reduced level by level and compared with the shape each kind must have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.functions.numbers import plain_double

NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:E[-+]?[0-9]+)?"

# final skeleton of each readable kind once pairs, rings, polygons and polygon lists
# are reduced to the tokens p, r, q and m
SKELETONS = {
    "POINTr": "POINT",
    "LINESTRINGr": "LINESTRING",
    "POLYGONq": "POLYGON",
    "MULTIPOINTr": "MULTIPOINT",
    "MULTIPOINTq": "MULTIPOINT",
    "MULTILINESTRINGq": "MULTILINESTRING",
    "MULTIPOLYGONm": "MULTIPOLYGON",
}
KINDS = ["POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON"]
POLYGONAL = ["POLYGON", "MULTIPOLYGON"]

VERTEX = "struct<x:double,y:double>"
PARTS = f"array<array<array<{VERTEX}>>>"


def srid_prefix(text: Column) -> Column:
    """The n of a leading ``SRID=n;`` (any case and spacing), else NULL."""
    n = F.regexp_extract(text, r"^\s*(?i:SRID)\s*=\s*([0-9]+)\s*;", 1)
    return F.when(n != "", n.cast("int"))


def strip_srid(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s*(?i:SRID)\s*=\s*[0-9]+\s*;", "")


def normalise_text(text: Column) -> Column:
    """Upper case, no SRID prefix, single spaces, none around brackets and commas."""
    t = F.upper(strip_srid(text))
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.regexp_replace(t, r" ?([(),]) ?", "$1")
    return F.trim(t)


def _skeleton(norm: Column) -> Column:
    s = F.regexp_replace(norm, f"{NUMBER} {NUMBER}", "p")
    s = F.regexp_replace(s, r"(?<=p),p", "")
    s = F.regexp_replace(s, r"\(p\)", "r")
    s = F.regexp_replace(s, r"(?<=r),r", "")
    s = F.regexp_replace(s, r"\(r\)", "q")
    s = F.regexp_replace(s, r"(?<=q),q", "")
    return F.regexp_replace(s, r"\(q\)", "m")


def _vertex(v: Column) -> Column:
    return F.struct(
        F.substring_index(v, " ", 1).try_cast("double").alias("x"),
        F.substring_index(v, " ", -1).try_cast("double").alias("y"),
    )


def _close(ring: Column) -> Column:
    return F.when(
        (F.size(ring) > 0) & ~((ring[0]["x"] == F.element_at(ring, -1)["x"])
                               & (ring[0]["y"] == F.element_at(ring, -1)["y"])),
        F.concat(ring, F.array(ring[0])),
    ).otherwise(ring)


def parse_wkt(df: DataFrame, text_col: str, out_col: str = "geom",
              default_srid: Column | None = None) -> DataFrame:
    """Add ``out_col``: the geometry struct parsed from WKT or EWKT ``text_col``.

    Keywords are case-blind, spacing is free and numbers may use exponents. The SRID
    is the prefix's, else ``default_srid``, else 4326. Open polygon rings are closed
    by repeating their first vertex. NULL text gives error ``missing``; text that is
    not one of the six kinds gives ``unreadable``. The work is split into separate
    projections so that each regular expression runs once per row.
    """
    text = F.col(text_col)
    srid = F.coalesce(srid_prefix(text), default_srid if default_srid is not None else F.lit(None),
                      F.lit(4326)).cast("int")
    staged = df.withColumn("_g_norm", normalise_text(text)).withColumn("_g_srid", srid)
    norm = F.col("_g_norm")
    staged = staged.withColumn("_g_skel", _skeleton(norm)) \
        .withColumn("_g_word", F.regexp_extract(norm, r"^([A-Z]+)", 1))
    word, skel = F.col("_g_word"), F.col("_g_skel")
    empty = word.isin(*KINDS) & (norm == F.concat(word, F.lit(" EMPTY")))
    kind_map = F.create_map(*[x for k, v in SKELETONS.items() for x in (F.lit(k), F.lit(v))])
    staged = staged.withColumn("_g_empty", empty) \
        .withColumn("_g_kind", F.when(empty, word).otherwise(kind_map[skel]))
    kind = F.col("_g_kind")
    depth = (
        F.when(kind == "MULTIPOLYGON", 3)
        .when(kind.isin("POLYGON", "MULTILINESTRING"), 2)
        .when((kind == "MULTIPOINT") & (skel == "MULTIPOINTq"), 2)
        .otherwise(1)
    )
    staged = staged.withColumn("_g_depth", depth)
    depth = F.col("_g_depth")
    body_len = F.length(norm) - F.length(word)
    inner = norm.substr(F.length(word) + depth + 1, body_len - depth * 2)
    part_texts = (
        F.when(kind == "MULTIPOLYGON", F.split(inner, r"\)\),\(\("))
        .when(kind == "MULTILINESTRING", F.split(inner, r"\),\("))
        .when((kind == "MULTIPOINT") & (depth == 2), F.split(inner, r"\),\("))
        .when(kind == "MULTIPOINT", F.split(inner, ","))
        .otherwise(F.array(inner))
    )
    polygonal = kind.isin(*POLYGONAL)
    parts = F.transform(
        part_texts,
        lambda p: F.transform(
            F.when(polygonal, F.split(p, r"\),\(")).otherwise(F.array(p)),
            lambda r: F.transform(F.split(r, ","), _vertex),
        ),
    )
    parts = F.when(polygonal, F.transform(parts, lambda p: F.transform(p, _close))).otherwise(parts)
    parts = (F.when(F.col("_g_empty"), F.array().cast(PARTS))
             .when(kind.isNotNull() & ~F.col("_g_empty"), parts))
    staged = staged.withColumn("_g_parts", parts)
    error = F.when(text.isNull(), F.lit("missing")).when(kind.isNull(), F.lit("unreadable"))
    staged = staged.withColumn("_g_verts", F.flatten(F.flatten(F.col("_g_parts"))))
    verts = F.col("_g_verts")
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    geom = F.struct(
        kind.alias("kind"), F.col("_g_srid").alias("srid"), F.col("_g_parts").alias("parts"),
        error.alias("error"),
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )
    temps = ["_g_norm", "_g_srid", "_g_skel", "_g_word", "_g_empty", "_g_kind", "_g_depth",
             "_g_parts", "_g_verts"]
    return staged.withColumn(out_col, geom).drop(*temps)


def part_count(geom: Column) -> Column:
    return F.size(geom["parts"]).cast("int")


def ring_count(geom: Column) -> Column:
    return F.aggregate(geom["parts"], F.lit(0), lambda acc, p: acc + F.size(p))


def vertex_count(geom: Column) -> Column:
    return F.size(F.flatten(F.flatten(geom["parts"]))).cast("int")


def _nested_text(arr: Column) -> Column:
    """WKT body of nested vertex arrays via one cast to text: ``[{x, y}, ...]`` to ``(x y, ...)``.

    Spark prints each double with its shortest round-trip digits.
    """
    text = F.translate(arr.cast("string"), "[]", "()")
    return F.regexp_replace(text, r"\{([^,{}]+), ([^,{}]+)\}", "$1 $2")


def _plain_exponents(text: Column) -> Column:
    """Rewrite numbers with an exponent inside a WKT body to plain digits."""
    items = F.split(text, r"(?<=[ (,])|(?=[ ),])")
    return F.array_join(F.transform(items, lambda t: F.when(
        F.contains(t, F.lit("E")), plain_double(t.try_cast("double"))).otherwise(t)), "")


def to_wkt(geom: Column) -> Column:
    """Canonical WKT: upper-case kind, one space, ', ' between items, plain numbers."""
    kind = geom["kind"]
    parts = geom["parts"]
    fast = (
        F.when(kind == "MULTIPOLYGON", _nested_text(parts))
        .when(kind == "POLYGON", _nested_text(parts[0]))
        .when(kind.isin("MULTILINESTRING", "MULTIPOINT"), _nested_text(F.transform(parts, lambda p: p[0])))
        .otherwise(_nested_text(parts[0][0]))
    )
    body = (F.when(F.size(parts) == 0, F.lit("EMPTY"))
            .when(F.instr(fast, "E") == 0, fast)
            .otherwise(_plain_exponents(fast)))
    return F.when(kind.isNotNull(), F.concat(kind, F.lit(" "), body))


def point_ewkt(x: Column, y: Column, srid: int = 4326) -> Column:
    """``SRID=n;POINT (x y)`` with plain shortest numbers; NULL if a coordinate is."""
    return F.when(
        x.isNotNull() & y.isNotNull(),
        F.concat(F.lit(f"SRID={srid};POINT ("), plain_double(x), F.lit(" "), plain_double(y), F.lit(")")),
    )
