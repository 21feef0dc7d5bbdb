"""Which polygons are valid: rings that neither cross nor touch themselves, holes inside their shell, members apart,
interiors in one piece.

All edges of a geometry are cut where they meet (see `arrangement`). A ring that is fine passes every point once;
rings may share points but no stretch; and what is left to tell is on which side of the other rings each ring lies.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terralayer.functions.plain_rings import is_plain_ring
from terralayer.functions.rings import polygons_of
from terralayer.operators.arrangement import ENDS, KEY, cover_pieces, cut_edges, on_grid, shape_edges, step_scale
from terralayer.session import stage


@F.arrow_udf(T.IntegerType())
def _count_areas(edges: pa.Array) -> pa.Array:
    return pa.array([len(polygons_of([tuple(edge[end] for end in ENDS) for edge in found])) for found in edges.to_pylist()], pa.int32())


def invalid_polygons(layer: DataFrame, name: str = "validity") -> DataFrame:
    """The ids of `layer` (id, geom) whose polygons break a rule. Ring direction, vertices on a straight edge and a
    vertex repeated in a row do no harm, and EMPTY is valid.

    Coordinates are compared to a ten-trillionth of the largest one of their geometry."""
    # A single ring that keeps clear of itself breaks no rule. Edges of the others alone are shuffled and compared.
    part = F.col("geom.parts")[0]
    single = F.when((F.size("geom.parts") == 1) & (F.size(part["rings"]) == 1), part["rings"][0])
    layer = stage(layer.where(~is_plain_ring(single)), f"{name}-doubtful")
    rings = layer.select("id", F.posexplode("geom.parts").alias("member", "part")).select("id", "member", F.posexplode("part.rings").alias("ring", "points"))
    # Every ring is a polygon of its own here. A ring's number tells its member, and whether it is a shell.
    one = F.struct(F.lit(0).alias("member"), F.lit("").alias("member_kind"), F.lit("POLYGON").alias("kind"), F.array("points").alias("rings"))
    number = F.col("member").cast("long") * 2**31 + F.col("ring")
    alone = rings.select(F.col("id").alias("grp"), F.lit(0).alias("role"), number.alias("shape"), F.struct(F.array(one).alias("parts")).alias("geom"))
    raw = shape_edges(alone, number="shape")
    scales = raw.groupBy("grp").agg(step_scale(F.max(F.greatest(*[F.abs(end) for end in ENDS]))).alias("scale"))
    edges = on_grid(raw.join(scales, "grp"), F.col("scale")).drop("scale").where("x1 != x2 or y1 != y2")
    pieces = stage(cut_edges(edges, keep_all=True), f"{name}-pieces")

    # A stretch that two edges share.
    shared = pieces.groupBy(KEY).agg(F.sum("n").alias("n")).where("n > 1").select("grp")
    # A point that one ring passes twice.
    ends = F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("x1", "y1"), ("x2", "y2"))])
    passed = pieces.select("grp", "poly", F.inline(ends)).groupBy("grp", "poly", "x", "y").count().where("count > 2").select("grp")
    # A ring of fewer than three corners, which has no area.
    present = raw.select("grp", "poly").distinct()
    flat = present.join(pieces.select("grp", "poly").distinct(), ["grp", "poly"], "left_anti").select("grp")

    # Pieces that a ring holds, and the other rings round them.
    clean = pieces.join(shared.union(passed).distinct(), "grp", "left_anti").where("n = 1").drop("n")
    covers = stage(cover_pieces(clean), f"{name}-covers")
    own = covers.where(F.col("left") != F.col("right")).select(*KEY, F.col("poly").alias("held"))
    member, held_member = F.floor(F.col("poly") / 2**31), F.floor(F.col("held") / 2**31)
    is_shell, held_shell = F.col("poly") % 2**31 == 0, F.col("held") % 2**31 == 0
    around = own.join(covers, KEY).where("held != poly and left and right")
    in_own_shell = F.max((member == held_member) & is_shell)
    in_hole = F.max((member == held_member) & ~is_shell)
    # Another member is in the way if its shell lies round the piece and none of its holes does.
    per_member = around.groupBy(*KEY, "held", member.alias("member")).agg(
        in_own_shell.alias("in_shell"), in_hole.alias("in_hole"),
        (F.max(is_shell & (member != held_member)) & ~F.max(~is_shell & (member != held_member))).alias("in_other"),
    )
    sides = own.join(per_member, [*KEY, "held"], "left").groupBy("grp", *ENDS, "held").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("in_shell", "in_hole", "in_other")]
    )
    misplaced = sides.where(F.when(held_shell, F.col("in_hole")).otherwise(~F.col("in_shell") | F.col("in_hole")) | F.col("in_other")).select("grp")

    # An interior that its rings cut into several pieces is drawn as several polygons.
    inner = covers.where(F.col("left") != F.col("right")).withColumn("inside_left", F.col("left") == is_shell)
    turned = F.struct(*[F.when(F.col("inside_left"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(ENDS, ["x2", "y2", "x1", "y1"], strict=True)])
    with_holes = inner.withColumn("member", member).groupBy("grp", "member").agg(F.collect_list(turned).alias("edges"), F.max("poly").alias("last"))
    split = with_holes.where(F.col("last") % 2**31 > 0).where(_count_areas("edges") != 1).select("grp")
    return shared.union(passed).union(flat).union(misplaced).union(split).distinct().withColumnRenamed("grp", "id")
