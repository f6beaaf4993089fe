"""Small helpers for building query plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter it pushes down, so a JSON parse or
    UDF would be re-evaluated for each one. Wrapping the expression in a single-element generator
    prevents this. Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by position."""
    return reduce(lambda left, right: left.union(right), dfs)


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
