"""Exact nearest-neighbour search on the globe, with no distance limit and no cross join.

Sites are indexed in a hierarchical grid. At each level, the search prunes cells that cannot contain
anything closer to the point than a known site. Only a few candidate cells remain per point and
level, in both dense and sparse regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.geo import great_circle_miles, unit_vector
from skyledger.operators.lookups import join_lookup
from skyledger.operators.scratch import materialize

# Each level splits a cell into four along each axis; leaf cells are about eight miles wide.
_CUTS, _LEVELS = 4, 5
_AXES = "xyz"
_ROUNDING_SLACK = 1e-12


def _cell_id_expr(level: int) -> str:
    grid_size = _CUTS**level
    x, y, z = (
        f"least(floor(({axis} + 1) * {grid_size // 2}), {grid_size - 1})"
        for axis in _AXES
    )
    return f"({x} * {grid_size} + {y}) * {grid_size} + {z}"


def _with_unit_vector(df: DataFrame) -> DataFrame:
    return df.select("*", *named_columns(**unit_vector("latitude", "longitude")))


def _build_cell_index(sites: DataFrame) -> DataFrame:
    """Return each non-empty cell with the bounding box of its sites and one sample site."""
    stack_args = ", ".join(
        f"{level}, {_cell_id_expr(max(level - 1, 1))}, {_cell_id_expr(level)}"
        for level in range(1, _LEVELS + 1)
    )
    bbox_aggs = {
        f"{bound}_{axis}": f"{bound}({axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    return (
        sites.selectExpr(
            *_AXES, f"stack({_LEVELS}, {stack_args}) AS (level, parent, cell)"
        )
        .groupBy("level", "parent", "cell")
        .agg(*named_columns(**bbox_aggs, sample="min(struct(x, y, z))"))
    )


def _refine_candidate_cells(
    candidates_df: DataFrame, cell_index_df: DataFrame
) -> DataFrame:
    """Expand each point's candidate cells to their children and prune those too far away."""
    min_sq_distance = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    sample_sq_distance = " + ".join(f"pow(sample.{a} - {a}, 2)" for a in _AXES)
    return (
        join_lookup(candidates_df, cell_index_df, "parent", "inner")
        .selectExpr(
            "*", f"min({sample_sq_distance}) OVER (PARTITION BY point_id) AS best"
        )
        .where(f"{min_sq_distance} <= best + {_ROUNDING_SLACK}")
        .selectExpr("point_id", "latitude", "longitude", *_AXES, "cell AS parent")
    )


def find_nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its distance in ``miles`` for each ``point_id``.

    Both inputs must have a valid ``latitude`` and ``longitude``. ``site`` can be any orderable
    type, and ties resolve to the smallest value. The result is empty if ``sites`` is empty.
    """
    locations_df = _with_unit_vector(
        sites.groupBy("latitude", "longitude").agg(*named_columns(site="min(site)"))
    )
    cell_index_df = materialize(_build_cell_index(locations_df), "site_cells")
    root_cells_expr = f"explode(sequence(0L, {_CUTS**3 - 1}L)) AS parent"
    candidates_df = (
        _with_unit_vector(points)
        .repartition("point_id")
        .selectExpr("*", root_cells_expr)
    )
    for level in range(1, _LEVELS + 1):
        candidates_df = _refine_candidate_cells(
            candidates_df, cell_index_df.where(f"level = {level}")
        )

    leaf_sites_df = locations_df.selectExpr(
        f"{_cell_id_expr(_LEVELS)} AS parent",
        "site",
        "latitude AS site_lat",
        "longitude AS site_lon",
    )
    miles_expr = great_circle_miles("latitude", "longitude", "site_lat", "site_lon")
    return (
        join_lookup(candidates_df, leaf_sites_df, "parent", "inner")
        .selectExpr("point_id", "site", f"{miles_expr} AS miles")
        .groupBy("point_id")
        .agg(*named_columns(nearest="min(struct(round(miles, 9), site, miles))"))
        .select("point_id", "nearest.site", "nearest.miles")
    )
