"""Expressions for unpivoting columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_columns(
    columns: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one row each, with the key in ``key_col`` and the value in ``value_col``.

    Unlike with ``unpivot``, Spark computes the result once and reuses it when a plan references it twice.
    """
    stack_args = (
        arg for key, column in columns.items() for arg in (F.lit(key), column)
    )
    return F.stack(F.lit(len(columns)), *stack_args).alias(key_col, value_col)
