"""Declared warehouse names, column order and types.

Tables are built with wide types and conformed only after the quality checks have run, so a value
that would not fit (an id past 32 bits, say) is reported by the checks instead of failing a cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.model import TABLE_ORDER, TABLES_BY_NAME


def conform_table(name: str, df: DataFrame, strict: bool = True) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their declared types.

    A value that does not fit fails the job, or becomes null if not ``strict``.
    """
    table = TABLES_BY_NAME[name]
    return df.select(*[(F.col(c).cast(t) if strict else F.col(c).try_cast(t)).alias(c) for c, t in table.columns])


def conform_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: conform_table(name, tables[name]) for name in TABLE_ORDER if name in tables}


def declared_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table as it would be written: name, position and type."""
    rows = []
    for name in TABLE_ORDER:
        if name not in tables:
            continue
        for pos, field in enumerate(conform_table(name, tables[name]).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)
