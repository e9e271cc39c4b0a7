"""Primary-key, foreign-key and column-type checks, each returning its violations as rows.

The warehouse's constraints are declared in :mod:`flakeline.model`; here every declaration becomes
a query, so a load can refuse bad data before it writes anything. Facts are reduced to distinct
key counts (partially aggregated map-side) before they meet their parents in an anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.model import TABLES_BY_NAME
from flakeline.session import materialize

_INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)
_BIGINT_RANGE = (-(2 ** 63), 2 ** 63 - 1)

PK_SCHEMA = "table_name string, key_value string, occurrences bigint"
FK_SCHEMA = "table_name string, column_name string, key_value string, child_rows bigint"
TYPE_SCHEMA = "table_name string, column_name string, bad_values bigint"


def _key(col: str) -> F.Column:
    """Keys are compared as ``long`` (every declared key is integral)."""
    return F.col(col).cast("long")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are null or occur more than once, per table (key = first column).

    The keys of all tables are stacked and counted in one aggregation, partially combined
    map-side, instead of one aggregation per table.
    """
    keys = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), _key(TABLES_BY_NAME[name].key).alias("k"))
        for name, df in tables.items()])
    counts = keys.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("k").isNull() | (F.col("occurrences") > 1)).select(
        "table_name", F.col("k").cast("string").alias("key_value"),
        F.col("occurrences").cast("long"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign-key values with no parent row: table, column, value and child rows.

    Every child table is read once for all its foreign keys, and their values are counted once; parent keys of every parent
    table are stacked once; one anti join on (parent table, value) finds the orphans.
    """
    spark = next(iter(tables.values())).sparkSession
    children, parents = [], {}
    for name, df in tables.items():
        keys = [fk for fk in TABLES_BY_NAME[name].foreign_keys if fk.parent in tables]
        if keys:
            children.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
                F.struct(F.lit(fk.column).alias("column_name"), F.lit(fk.parent).alias("parent"),
                         _key(fk.column).alias("k")) for fk in keys]))).where("k is not null"))
        for fk in keys:
            parents[fk.parent] = tables[fk.parent].select(
                F.lit(fk.parent).alias("parent"), _key(fk.parent_column).alias("k"))
    if not children:
        return spark.createDataFrame([], FK_SCHEMA)
    counted = reduce(DataFrame.unionByName, children).groupBy(
        "table_name", "column_name", "parent", "k").agg(F.count(F.lit(1)).alias("child_rows"))
    known = reduce(DataFrame.unionByName, parents.values()).distinct()
    missing = counted.join(known, ["parent", "k"], "left_anti")
    return missing.select("table_name", "column_name", F.col("k").cast("string").alias(
        "key_value"), F.col("child_rows").cast("long"))


def _bad_value(col: str, declared: str, actual: T.DataType, limit: int | None) -> F.Column:
    c = F.col(col)
    if declared == "string":
        if limit is None:
            return F.lit(False)
        return F.length(c.cast("string")) > limit
    if declared in ("int", "bigint"):
        lo, hi = _INT_RANGE if declared == "int" else _BIGINT_RANGE
        if isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType)):
            return F.lit(False)
        if isinstance(actual, T.LongType) and declared == "bigint":
            return F.lit(False)
        as_number = c.try_cast("double") if isinstance(actual, T.StringType) else c
        whole = as_number.try_cast("decimal(38,0)") == as_number.try_cast("decimal(38,10)")
        return c.isNotNull() & ~F.coalesce(
            (as_number >= lo) & (as_number <= hi) & whole, F.lit(False))
    return c.isNotNull() & c.try_cast(declared).isNull()


def misfits(name: str, df: DataFrame) -> list[F.Column]:
    """For each declared column of a table, an aggregate that counts the values check_column_types reports."""
    table = TABLES_BY_NAME[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    return [F.count(F.when(_bad_value(c, t, actual[c], table.text_limits.get(c)), 1)).alias(c) for c, t in table.columns]


def check_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column, how many non-null values do not fit the declared type or width.

    Each row emits only the names of its violating columns; all tables are stacked and counted
    in one aggregation.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        table = TABLES_BY_NAME[name]
        actual = {f.name: f.dataType for f in df.schema.fields}
        flags = [F.when(_bad_value(c, t, actual[c], table.text_limits.get(c)), F.lit(c))
                 for c, t in table.columns if c in actual]
        if not flags:
            continue
        bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.explode(bad).alias("column_name")))
    if not parts:
        return spark.createDataFrame([], TYPE_SCHEMA)
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("bad_values"))


class ValidationError(RuntimeError):
    """The model breaks a declared constraint; nothing may be written."""


def validate_model(tables: dict[str, DataFrame], bad_columns: list[tuple[str, str, int]] | None = None,
                   examples: int = 20) -> None:
    """Raise :class:`ValidationError` if any check finds a violation.

    The three checks run as one job; tables already written with their declared types bring what
    :func:`misfits` counted on the way as ``bad_columns``. The message shows some violations and
    names the table that holds all of them.
    """
    spark = next(iter(tables.values())).sparkSession
    types = check_column_types(tables) if bad_columns is None else spark.createDataFrame(bad_columns, TYPE_SCHEMA)
    results = [
        check_primary_keys(tables).select(
            F.lit("primary key").alias("check"), "table_name",
            F.concat_ws("=", F.lit("key"), F.coalesce("key_value", F.lit("null"))).alias("detail"),
            F.col("occurrences").alias("rows")),
        check_foreign_keys(tables).select(
            F.lit("foreign key").alias("check"), "table_name",
            F.concat_ws("=", "column_name", "key_value").alias("detail"),
            F.col("child_rows").alias("rows")),
        types.select(
            F.lit("column type").alias("check"), "table_name",
            F.col("column_name").alias("detail"), F.col("bad_values").alias("rows")),
    ]
    violations = materialize(reduce(DataFrame.unionByName, results), "violations")
    found = violations.take(examples)
    if found:
        shown = "; ".join(f"{r.check} {r.table_name} {r.detail} ({r.rows} rows)" for r in found)
        where = violations.inputFiles()[0].rpartition("/")[0]
        raise ValidationError(f"model failed validation: {shown} ({violations.count()} in all, stored in {where})")


def relanded_runs(landed: DataFrame, history: DataFrame) -> DataFrame:
    """One row per landed run: its items, those sent before, and the run it repeats, if any.

    A run repeats the first earlier run that holds at least nine tenths of its items.
    """
    runs = landed.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
    place = F.struct("landed_at", "run_id")
    items = (landed.select("run_id", "order_item_id").where("order_item_id is not null").distinct()
             .join(runs, "run_id").select("run_id", "order_item_id", place.alias("place")))
    first = items.groupBy("order_item_id").agg(F.min("place").alias("first_place"))
    known = history.select("order_item_id").distinct().withColumn("known", F.lit(1))
    counts = (items.join(first, "order_item_id").join(known, "order_item_id", "left").groupBy("run_id")
              .agg(F.count("*").alias("items"), F.count("known").alias("history_items"),
                   F.count_if(F.col("first_place") < F.col("place")).alias("earlier_items")))
    later, earlier = items.alias("later"), items.alias("earlier")
    shared = (later.join(earlier, (F.col("later.order_item_id") == F.col("earlier.order_item_id"))
                         & (F.col("earlier.place") < F.col("later.place")))
              .groupBy("later.run_id", F.col("earlier.place").alias("place")).agg(F.count("*").alias("shared")))
    original = (shared.join(counts, "run_id").where("10 * shared >= 9 * items")
                .groupBy("run_id").agg(F.min("place").alias("original")))
    return runs.join(counts, "run_id", "left").join(original, "run_id", "left").select(
        "run_id", "landed_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("items", "history_items", "earlier_items")],
        F.col("original.run_id").alias("original_run_id"))


def audit_reconciliation(landed: DataFrame, clean: DataFrame, audit: DataFrame) -> DataFrame:
    """Per run: the orders that landed, what the audit log says was loaded, and how the two differ.

    ``clean`` holds the landed rows that survive cleaning, each run cleaned on its own.
    """
    orders = clean.select("run_id", "order_id").distinct().groupBy("run_id").agg(F.count("*").alias("orders"))
    runs = (landed.select("run_id").where("run_id is not null").distinct().join(orders, "run_id", "left")
            .select("run_id", F.coalesce("orders", F.lit(0)).alias("landed_orders")))
    success = F.upper("estado") == "SUCCESS"
    loads = audit.where("run_id is not null").groupBy("run_id").agg(
        F.count_if(success).alias("successes"), F.sum(F.when(success, F.col("filas_insertadas"))).alias("reported_orders"))
    both = runs.join(loads, "run_id", "full").withColumns({
        c: F.coalesce(c, F.lit(0)).cast("long") for c in ("successes", "reported_orders")})
    finding = (F.when(F.col("landed_orders").isNull(), "not_landed").when(F.col("successes") == 0, "not_loaded")
               .when(F.col("successes") > 1, "loaded_again")
               .when(F.col("reported_orders") != F.col("landed_orders"), "count_differs").otherwise("ok"))
    return both.select("run_id", "landed_orders", "successes", "reported_orders", finding.alias("finding"))
