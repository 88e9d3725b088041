"""Split an append-only table into batches by ID range."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def iter_id_batches(
    df: DataFrame,
    id_column: str,
    n_batches: int = DEFAULT_BATCHES,
    after: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield rows with IDs greater than ``after`` in up to ``n_batches`` ascending ranges of similar size.

    Each batch is yielded with its maximum ID. Stored as the batch ID, this high-water mark lets a restarted
    job resume even if the table has grown and the batch boundaries have changed.
    """
    row_id = F.col(id_column)
    pending = df if after is None else df.filter(row_id > after)
    fractions = [(index + 1) / n_batches for index in range(n_batches)]
    bounds, max_id = pending.agg(
        F.percentile_approx(row_id, fractions, 1000), F.max(row_id)
    ).first()
    if max_id is None:
        return
    for upper_bound in sorted(
        {*(bound for bound in bounds[:-1] if bound < max_id), max_id}
    ):
        yield upper_bound, pending.filter(row_id <= upper_bound)
        pending = df.filter(row_id > upper_bound)
