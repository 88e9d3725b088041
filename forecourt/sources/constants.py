"""Small constant DataFrames. ``createDataFrame`` would start Python workers and hide their size from the optimizer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def literal_dataframe(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[str | int]]
) -> DataFrame:
    """Create a DataFrame from literals, for report rows that must appear even when the input is empty."""
    literals = (F.lit(value) for row in rows for value in row)
    return spark.range(1, numPartitions=1).select(
        F.stack(F.lit(len(rows)), *literals).alias(*columns)
    )
