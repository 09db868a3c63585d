"""Single-linkage clustering of points on three integer axes, without pairwise comparisons.

Points are bucketed into grid cells sized to the distance thresholds, so all points in a cell are
linked and links can only span adjacent cells. Connected components therefore runs on a graph of
cells with at most 26 edges each, regardless of point density.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from feedmill.operators.components import connected_components
from feedmill.operators.lookup import lookup_join
from feedmill.workspace import cut_lineage

_AXES = ("t", "x", "y")
# A cell ID packs the three grid coordinates, t first, so each neighbour is at a fixed ID offset.
_STRIDES = {"t": 1 << 34, "x": 1 << 17, "y": 1}
_FORWARD_NEIGHBOR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def cluster_nearby_points(
    points_df: DataFrame, t_threshold: int, xy_threshold: int
) -> DataFrame:
    """Add ``chain``, the ID of each point's connected component.

    Two points are linked if ``t`` differs by at most ``t_threshold``, and ``x`` and ``y`` each differ
    by at most ``xy_threshold``. ``x`` and ``y`` may span 65,000 cells either side of zero, and
    ``t`` 500 million. ``points_df`` is read twice, so it should be checkpointed.
    """
    widths = {"t": t_threshold + 1, "x": xy_threshold + 1, "y": xy_threshold + 1}
    offsets = {axis: f"pmod({axis}, {widths[axis]})" for axis in _AXES}
    cell_id = " + ".join(
        f"({axis} - {offsets[axis]}) DIV {widths[axis]} * {_STRIDES[axis]}"
        for axis in _AXES
    )
    bucketed_df = points_df.selectExpr("*", f"{cell_id} AS cell")

    # For each (x, y) location in a cell, only the minimum and maximum t matter for links to other cells.
    locations_df = cut_lineage(
        bucketed_df.selectExpr(
            "cell", *(f"{offsets[axis]} AS {axis}" for axis in _AXES)
        )
        .groupBy("cell", "x", "y")
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    )
    candidates_df = cut_lineage(_find_candidate_cell_pairs(locations_df))
    # With at most one unresolved axis, the bounding box check already proves the closest points on it are linked.
    needs_exact_check = expr("abs(dt) + abs(dx) + abs(dy) > 1")
    confirmed_df = candidates_df.filter(~needs_exact_check).select("source", "target")
    components_df = connected_components(
        confirmed_df.union(
            _filter_linked_cell_pairs(
                candidates_df.filter(needs_exact_check), locations_df, xy_threshold
            )
        )
    )
    labelled_df = lookup_join(
        bucketed_df,
        components_df.withColumnRenamed("node", "cell"),
        ["cell"],
        "t, x, y",
        how="left",
    )
    return labelled_df.select(
        *points_df.columns, coalesce("component", "cell").alias("chain")
    )


def _find_candidate_cell_pairs(locations_df: DataFrame) -> DataFrame:
    """Return adjacent ``source`` and ``target`` cells whose bounding boxes are within the distance thresholds.

    ``dt``, ``dx`` and ``dy`` give the direction from source to target. They are 0 for a resolved
    axis, meaning one on which all points of both cells are within the threshold.
    """
    boxes_df = locations_df.groupBy("cell").agg(
        expr("struct(min(first_t) AS t, min(x) AS x, min(y) AS y) AS low"),
        expr("struct(max(last_t) AS t, max(x) AS x, max(y) AS y) AS high"),
    )
    directions = ", ".join(
        f"struct({dt} AS dt, {dx} AS dx, {dy} AS dy)"
        for dt, dx, dy in _FORWARD_NEIGHBOR_OFFSETS
    )
    cell_id_offset = " + ".join(f"bigint(d{axis}) * {_STRIDES[axis]}" for axis in _AXES)
    # Most neighbouring cells are empty, so join on the target first and fetch the source box only for matches.
    neighbours_df = (
        boxes_df.selectExpr("cell AS source", f"inline(array({directions}))")
        .withColumn("target", expr(f"source + {cell_id_offset}"))
        .join(boxes_df.toDF("target", "far_low", "far_high").hint("merge"), "target")
        .join(boxes_df.toDF("source", "low", "high").hint("merge"), "source")
    )
    box_conditions = (
        f"(d{a} = 0 OR if(d{a} > 0, far_low.{a} < high.{a}, far_high.{a} > low.{a}))"
        for a in _AXES
    )
    unresolved_axes = (
        f"if(if(d{a} > 0, far_high.{a} < low.{a}, far_low.{a} > high.{a}), 0, d{a}) AS d{a}"
        for a in _AXES
    )
    return neighbours_df.filter(" AND ".join(box_conditions)).selectExpr(
        "source", "target", *unresolved_axes
    )


def _filter_linked_cell_pairs(
    candidates_df: DataFrame, locations_df: DataFrame, xy_threshold: int
) -> DataFrame:
    """Keep the cell pairs in which some source point is within the distance thresholds of some target point.

    On an axis where the target is one cell ahead, a target point is within the threshold of a source
    point if and only if its in-cell offset is smaller. With offsets signed by direction, this becomes
    a dominance query: find a target point that is <= a source point on all three axes.

    A sweep along one axis with a running minimum of another handles two axes. If x is a third unresolved
    axis, it is compared bitwise: ``a < b`` if and only if ``a`` has 0 and ``b`` has 1 after a common
    prefix, so each point takes part in one sweep per such bit. A sweep covers at most two cells' locations.
    """

    def signed_offset(axis: str, offset: str) -> str:
        return f"d{axis} * {offset} + if(is_source, 0, abs(d{axis}))"

    t = signed_offset("t", "if((dt > 0) = is_source, last_t, first_t)")
    x = signed_offset("x", "x")
    y = signed_offset("y", "y")
    highest_bit = (xy_threshold + 1).bit_length() - 1
    sweep_df = (
        candidates_df.selectExpr(
            "*",
            "dt * dx * dy != 0 AS has_third",
            "explode(array(source, target)) AS cell",
        )
        .join(locations_df.hint("merge"), "cell")
        .withColumn("is_source", expr("cell = source"))
        .selectExpr(
            "source",
            "target",
            "is_source",
            f"if(dy = 0, {x}, {y}) AS swept",
            f"if(dt = 0, {x}, {t}) AS minimised",
            f"if(has_third, {x} + if(dx < 0, {xy_threshold}, 0), 0) + int(is_source) AS third",
            f"explode(sequence(0, if(has_third, {highest_bit}, 0))) AS bit",
        )
    )
    running_target_min = """min(if(is_source, NULL, minimised)) OVER (
        PARTITION BY source, target, bit, shiftright(third, bit + 1)
        ORDER BY swept, is_source ROWS UNBOUNDED PRECEDING)"""
    return (
        sweep_df.filter("(getbit(third, bit) = 1) = is_source")
        .withColumn("least_of_targets", expr(running_target_min))
        .filter("is_source AND least_of_targets <= minimised")
        .select("source", "target")
        .distinct()
    )
