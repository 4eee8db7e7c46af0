"""Exact radius searches that avoid enumerating all pairs in dense areas.

A *site* is a distinct position, which any number of rows may share. Sites are indexed in a grid
whose cells are two radii wide, so a search probes at most eight cells. Dense cells are recursively
subdivided into bounding boxes. A box entirely within the radius is matched as a single *node*, a
box entirely outside is pruned, and only boxes that cross the search boundary are expanded.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sqrt,
    struct,
)

from meterhouse.functions.geo import (
    EARTH_RADIUS_M,
    chord_length,
    to_cartesian,
    great_circle_length,
)
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import with_dense_ids
from meterhouse.operators.unions import union_all
from meterhouse.scratch import materialize

AXES = ("px", "py", "pz")
# Cells with more sites than this are subdivided. The limit for boxes is 1/16 of this.
MAX_SITES_PER_CELL = 512
SPLITS_PER_AXIS = 4
# Site ids are multiples of this. A box's node id is its smallest site id plus its depth.
MAX_DEPTH = 16
# A grid cell id is packed into one bigint, with this many bits per axis.
AXIS_BITS = 21
# Sites are sorted into tiles by their boxes at these depths; negative depths span many cells.
TILE_DEPTHS = (-3, -1, 0, 1, 2, 4)

# Minimum and maximum squared distance from a query site to a bounding box.
MIN_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in AXES
)
MAX_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(greatest({a} - low_{a}, high_{a} - {a}), 2)" for a in AXES
)


def as_sites(positions: DataFrame, longitude: str, latitude: str) -> DataFrame:
    """Add a ``site`` id and Cartesian coordinates to a table of distinct positions."""
    site_id = monotonically_increasing_id() * MAX_DEPTH
    coordinates = dict(zip(AXES, to_cartesian(longitude, latitude)))
    return materialize(positions.withColumns({"site": site_id, **coordinates}))


class SiteIndex:
    """Spatial index over ``targets`` (from ``as_sites``) for searches within ``radius_m``."""

    def __init__(
        self,
        targets: DataFrame,
        radius_m: float,
        sites_per_cell: int = MAX_SITES_PER_CELL,
    ):
        self._reach = chord_length(radius_m)
        self._sites_per_cell = sites_per_cell
        if EARTH_RADIUS_M / self._side(1) >= (1 << AXIS_BITS - 1) - 1:
            raise ValueError(f"a radius of {radius_m} m is too small for the grid")
        self._levels: list[DataFrame] = []
        self._members: list[DataFrame] = []

        sites = targets.select("site", *AXES, _cell_id(self._side(0)).alias("parent"))
        for depth in range(1, MAX_DEPTH):
            max_sites = (
                sites_per_cell
                if depth == 1
                else math.ceil(sites_per_cell / SPLITS_PER_AXIS**2)
            )
            dense_parents = (
                sites.groupBy("parent")
                .count()
                .filter(col("count") > max_sites)
                .select("parent")
            )
            if dense_parents.isEmpty():
                break
            sites = self._divide(sites, materialize(dense_parents), depth)
        self._levels.append(_as_bounding_boxes(sites))

    def close_cell(self) -> Column:
        """Return a site's cell id in a finer grid, where sites sharing a cell are mutually in range.

        No node spans more than one of these cells.
        """
        return _cell_id(self._side(1))

    def links(self, sites: DataFrame) -> DataFrame:
        """Pair each ``site`` with nodes that cover every target within the radius exactly once."""
        within_radius = col("far") <= self._reach**2
        return self._descend(sites, within_radius, lambda boxes: boxes).select(
            "site", "node"
        )

    def tiles(self, sites: DataFrame) -> DataFrame:
        """Assign each ``site`` to a ``tile``, a bounded-size group of nearby sites."""
        spatial_order = [
            floor(col(a) / self._side(depth)) for depth in TILE_DEPTHS for a in AXES
        ]
        ranked = with_dense_ids(sites.select("site", *AXES), spatial_order, "rank")
        return ranked.selectExpr("site", f"rank div {self._sites_per_cell} AS tile")

    def per_node(self, site_values: DataFrame, **aggregates: Column) -> DataFrame:
        """Roll up target site columns to nodes, combining the sites in a box with ``aggregates``."""
        leaf_nodes = site_values.select(col("site").alias("node"), *aggregates)
        if not self._members:
            return leaf_nodes
        boxes_by_site = (
            union_all(self._members)
            .groupBy("site")
            .agg(collect_list("node").alias("boxes"))
        )
        containing_nodes = array_append(coalesce("boxes", array()), col("site"))
        return (
            site_values.join(boxes_by_site, "site", "left")
            .withColumn("node", explode(containing_nodes))
            .groupBy("node")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )

    def nearest_other(self, sites: DataFrame) -> DataFrame:
        """Return ``distance_m`` from each ``site`` to its nearest other target in range, if any."""

        def prune_distant_boxes(boxes: DataFrame) -> DataFrame:
            # Any box's farthest corner bounds the nearest-neighbour distance, so prune boxes beyond it.
            upper_bound = F.min("far").over(Window.partitionBy("site"))
            return boxes.withColumn("bound", upper_bound).filter("near <= bound")

        candidates = self._descend(
            sites, expr("first_site = last_site"), prune_distant_boxes
        )
        distance = great_circle_length(sqrt(F.min("far"))).alias("distance_m")
        return candidates.filter("first_site != site").groupBy("site").agg(distance)

    def _side(self, depth: int) -> float:
        return 2 * self._reach / SPLITS_PER_AXIS**depth

    def _divide(
        self, sites: DataFrame, dense_parents: DataFrame, depth: int
    ) -> DataFrame:
        """Build one tree level and return the sites of dense parents, assigned to child boxes."""
        subcell = struct(*(floor(col(axis) / self._side(depth)) for axis in AXES))
        dense_sites = lookup_join(sites, dense_parents, ["parent"], "semi").withColumn(
            "part", subcell
        )
        boxes = materialize(
            dense_sites.groupBy("parent", "part").agg(
                (F.min("site") + depth).alias("node"),
                F.min("site").alias("first_site"),
                F.max("site").alias("last_site"),
                *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
                *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
            )
        )
        leaves = _as_bounding_boxes(
            lookup_join(sites, dense_parents, ["parent"], "anti")
        )
        self._levels.append(materialize(leaves.unionByName(boxes.drop("part"))))

        nodes = boxes.select("parent", "part", "node")
        child_sites = materialize(
            _descend_into_nodes(lookup_join(dense_sites, nodes, ["parent", "part"]))
        )
        self._members.append(child_sites.select("site", col("parent").alias("node")))
        return child_sites

    def _start(self, sites: DataFrame) -> DataFrame:
        """Pair each site with the 2x2x2 block of grid cells that its search radius can intersect."""
        corner_cell = _cell_id(self._side(0), shift=-self._reach)
        offsets = [
            sum(
                (corner_index >> axis & 1) << axis * AXIS_BITS
                for axis in range(len(AXES))
            )
            for corner_index in range(1 << len(AXES))
        ]
        exploded = sites.select("site", *AXES, explode(lit(offsets)).alias("step"))
        return exploded.select(
            "site", *AXES, (corner_cell + col("step")).alias("parent")
        )

    def _descend(
        self,
        sites: DataFrame,
        stop_condition: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Traverse the tree, pairing sites with the boxes in range that meet ``stop_condition``.

        Other boxes in range are expanded at the next level, unless ``prune`` removes them.
        """
        frontier, matches = self._start(sites), []
        intersects_radius = expr(MIN_SQUARED_DISTANCE_SQL) <= self._reach**2
        for depth, boxes in enumerate(self._levels):
            frontier = materialize(frontier) if depth else frontier
            pairs = lookup_join(frontier, boxes, ["parent"], where=intersects_radius)
            pairs = pairs.selectExpr(
                "*",
                f"{MIN_SQUARED_DISTANCE_SQL} AS near",
                f"{MAX_SQUARED_DISTANCE_SQL} AS far",
            )
            matches.append(pairs.filter(stop_condition))
            frontier = _descend_into_nodes(prune(pairs.filter(~stop_condition)))
        return union_all(matches)


def _cell_id(cell_size: float, shift: float = 0.0) -> Column:
    grid_coords = [
        floor((col(axis) + shift) / cell_size) + (1 << AXIS_BITS - 1) for axis in AXES
    ]
    return sum(
        shiftleft(coord, axis * AXIS_BITS) for axis, coord in enumerate(grid_coords)
    )


def _as_bounding_boxes(sites: DataFrame) -> DataFrame:
    """Represent each site as a zero-size bounding box."""
    bound_exprs = [
        f"{axis} AS {bound}_{axis}" for bound in ("low", "high") for axis in AXES
    ]
    id_exprs = ["site AS node", "site AS first_site", "site AS last_site"]
    return sites.selectExpr("parent", *id_exprs, *bound_exprs)


def _descend_into_nodes(df: DataFrame) -> DataFrame:
    return df.select("site", *AXES, col("node").alias("parent"))
