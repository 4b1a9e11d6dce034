"""Table profiles: row count and, per column, its type and non-null count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, data_type, n_rows, n_non_null (NaN counts)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"_c{i}")
                                                  for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                                        F.col(f"_c{i}").alias("n_non_null")) for i, c in enumerate(cols)]))
    return agg.select(F.lit(table_name).alias("table_name"), F.col("_n").alias("n_rows"), rows.alias("r")).select(
        "table_name", "r.column_name", "r.data_type", "n_rows", "r.n_non_null")
