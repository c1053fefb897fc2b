"""A profile of written tables: what each column holds, read back from the files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its type, the rows, those not NULL, and the sum of numbers.

    All columns come from one aggregate over one scan.
    """
    def entry(field):
        column = F.col(f"`{field.name}`")
        # Sums of ids can exceed a long.
        number = column.cast("decimal(20,0)") if isinstance(field.dataType, IntegralType) else column
        total = F.sum(number).cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        kind = field.dataType.simpleString().replace("bigint", "long")
        return F.struct(F.lit(field.name).alias("column_name"), F.lit(kind).alias("type"), F.count(F.lit(1)).alias("rows"),
                        F.count(column).alias("filled"), total.alias("total"))

    entries = table.agg(F.array(*map(entry, table.schema.fields)).alias("entries"))
    return entries.select(F.lit(name).alias("table_name"), F.inline("entries"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The column profiles of all ``tables``, by name."""
    return reduce(DataFrame.unionByName, (column_profile(name, table) for name, table in tables.items()))
