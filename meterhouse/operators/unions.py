"""Union tables by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from meterhouse.operators.columns import cast_columns, quoted


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_common_columns(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables on the columns they all share, in the first table's column order.

    A column that is a string in any table is cast to string in all of them. Spark would otherwise
    coerce it to a number, turning the code ``01`` into 1.
    """
    schemas = [dict(table.dtypes) for table in tables]
    common_cols = [
        name for name in schemas[0] if all(name in schema for schema in schemas)
    ]
    string_casts = {
        name: "string"
        for name in common_cols
        if any(schema[name] == "string" for schema in schemas)
    }
    return union_all(
        cast_columns(table, string_casts).select(*map(quoted, common_cols))
        for table in tables
    )


def union_tagged(tables: Mapping[object, DataFrame], tag_column: str) -> DataFrame:
    """Union tables with ``union_common_columns``, recording each row's source in ``tag_column``."""
    return union_common_columns(
        [table.withColumn(tag_column, lit(tag)) for tag, table in tables.items()]
    )


def union_keys(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct values of ``key`` across all tables, including null."""
    return union_all(table.select(key) for table in tables).distinct()


def stack_columns(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Unpivot several columns into a single column, in one pass over the table."""
    return df.select(explode(array(*columns)).alias(name))
