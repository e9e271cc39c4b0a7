"""Key resolution joins: names to surrogate ids.

Dimension tables are small in practice but not bounded by anything the data promises. The
numbered dimensions are written out as tables, so the planner knows their real size and
broadcasts them only under its size threshold; past it the join stays a sort-merge join that
adaptive execution may still switch or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.session import materialize


def resolve_by_name(rows: DataFrame, dim: DataFrame, row_col: str, name_col: str,
                    id_col: str, how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Swap ``row_col`` of ``rows`` for ``id_col`` of the ``dim`` row whose ``name_col`` equals it.

    The dimension must be unique on ``name_col`` so that rows never fan out.
    """
    side = dim.select(F.col(name_col).alias("_name"), F.col(id_col))
    cond = (F.col(row_col).eqNullSafe(F.col("_name")) if null_safe
            else F.col(row_col) == F.col("_name"))
    return rows.join(side, cond, how).drop("_name")


def hierarchy_level_join(pairs: DataFrame, parent_dim: DataFrame, parent_col: str,
                         parent_name: str, parent_id: str) -> DataFrame:
    """Attach every parent id whose name equals ``parent_col`` (one row per pair and match).

    Matching is by name only, one level up: a parent name that occurs under several
    grandparents fans the pair out into one row per parent.
    """
    side = parent_dim.select(F.col(parent_name).alias("_parent_name"), F.col(parent_id))
    return pairs.join(side, F.col(parent_col) == F.col("_parent_name"), "inner") \
        .drop("_parent_name")


def geo_bridge(city: DataFrame, state: DataFrame) -> DataFrame:
    """Every city with the name of the state whose id it carries."""
    return city.join(state.select("state_id", "state_name"), "state_id", "inner") \
        .select("city_id", "city_name", "state_id", "state_name")


def lowest_id_bridge(bridge: DataFrame) -> DataFrame:
    """Reduce the bridge to one row per (city name, state name), keeping the lowest city id.

    Reducing before the join is what keeps fact rows from fanning out when a state name is shared
    by several countries.
    """
    return bridge.groupBy("city_name", "state_name").agg(F.min("city_id").alias("city_id"))


def resolve_composite_key(rows: DataFrame, bridge: DataFrame, city_col: str = "order_city",
                          state_col: str = "order_state") -> DataFrame:
    """Add ``city_id``: the lowest id among bridge rows matching both names; null if none."""
    # Written out, so that the planner knows its real size and need not shuffle rows on a hot city.
    reduced = materialize(lowest_id_bridge(bridge), "city-keys")
    side = reduced.select(F.col("city_name").alias("_city"), F.col("state_name").alias("_state"),
                          "city_id")
    cond = (F.col(city_col) == F.col("_city")) & (F.col(state_col) == F.col("_state"))
    return rows.join(side, cond, "left").drop("_city", "_state")
