"""Planar point-in-polygon joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ["_level", "_column", "_row"]
# Minimum grid cell size, so that degenerate polygons with zero extent still map to a cell.
MIN_CELL_SIZE = 2.0**-30


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, x: str, y: str, ring_col: str = "ring"
) -> DataFrame:
    """Join each point to every polygon that strictly contains it, excluding boundary points.

    `ring_col` holds a closed ring as `array<struct<x, y>>`. Each polygon is indexed by the few
    cells its bounding box overlaps, in a grid with cells about half its size. Each point probes
    its cell at every grid level in use. This gives an equi-join on nearby candidates, regardless
    of the mix of large and small polygons.
    """
    attributes = [name for name in polygons.columns if name != ring_col]
    polygon_index = _index_polygons_by_cell(polygons, attributes, F.col(ring_col))
    # A level is the binary exponent of a double, so there are about a thousand at most.
    levels = polygon_index.agg(F.collect_set("_level")).scalar()
    probes = (
        points.dropna(subset=[x, y])
        .withColumn("_levels", levels)
        .withColumn("_level", F.explode("_levels"))
        .withColumns({"_column": _cell_index(F.col(x)), "_row": _cell_index(F.col(y))})
    )
    in_bbox = F.col(x).between(F.col("_left"), F.col("_right")) & F.col(y).between(
        F.col("_bottom"), F.col("_top")
    )
    return (
        probes.join(polygon_index, CELL_KEYS)
        .filter(in_bbox & _is_strictly_inside(F.col(x), F.col(y), F.col("_edges")))
        .select(*points.columns, *attributes)
    )


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(F.lit(2.0), F.col("_level")))


def _index_polygons_by_cell(
    polygons: DataFrame, attributes: list[str], ring: Column
) -> DataFrame:
    num_edges = F.greatest(F.size(ring) - 1, F.lit(0))
    with_bbox = polygons.select(
        *attributes,
        F.zip_with(
            F.slice(ring, 1, num_edges),
            F.slice(ring, 2, num_edges),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        ).alias("_edges"),
        F.array_min(ring["x"]).alias("_left"),
        F.array_max(ring["x"]).alias("_right"),
        F.array_min(ring["y"]).alias("_bottom"),
        F.array_max(ring["y"]).alias("_top"),
    )
    extent = F.greatest(
        F.col("_right") - F.col("_left"), F.col("_top") - F.col("_bottom")
    )

    def explode_cells(min_col: str, max_col: str) -> Column:
        return F.explode(
            F.sequence(_cell_index(F.col(min_col)), _cell_index(F.col(max_col)))
        )

    return (
        with_bbox.withColumn(
            "_level", F.ceil(F.log2(F.greatest(extent / 2, F.lit(MIN_CELL_SIZE))))
        )
        .withColumn("_column", explode_cells("_left", "_right"))
        .withColumn("_row", explode_cells("_bottom", "_top"))
    )


def _is_strictly_inside(x: Column, y: Column, edges: Column) -> Column:
    """Test containment by casting a ray to the right (even-odd rule), excluding boundary points."""

    def cross_product(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return (end.x - start.x) * (y - start.y) - (x - start.x) * (end.y - start.y)

    def in_edge_bounds(edge: Column, axis: str, value: Column) -> Column:
        endpoints = edge["start"][axis], edge["end"][axis]
        return value.between(F.least(*endpoints), F.greatest(*endpoints))

    def is_on_edge(edge: Column) -> Column:
        return (
            in_edge_bounds(edge, "y", y)
            & in_edge_bounds(edge, "x", x)
            & (cross_product(edge) == 0)
        )

    def ray_crosses_edge(edge: Column) -> Column:
        ends_above = edge["end"].y > y
        return ((edge["start"].y > y) != ends_above) & (
            (cross_product(edge) > 0) == ends_above
        )

    return (F.size(F.filter(edges, ray_crosses_edge)) % 2 == 1) & ~F.exists(
        edges, is_on_edge
    )
