"""SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Names each DataFrame as a temporary view and runs ``query`` over them. Base and
    derived tables alike become queryable by name; Catalyst plans the SQL exactly as it
    would the equivalent DataFrame calls. Afterwards the names stand for what they stood
    for before."""
    earlier = {name: spark.table(name) for name in tables
               if any(t.isTemporary and t.name == name for t in spark.catalog.listTables(pattern=name))}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in tables:
            if name in earlier:
                earlier[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
