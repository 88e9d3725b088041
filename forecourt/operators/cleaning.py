"""Optional cleaning stages applied to extracted records before they are written to the feed."""

from collections.abc import Callable, Collection
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forecourt.functions.text import empty_to_null, strip_text
from forecourt.records import FIELDS, HEADLINE_FIELDS

Stage = Callable[[DataFrame], DataFrame]


def clean_fields(
    records: DataFrame, leave: Collection[str] = HEADLINE_FIELDS
) -> DataFrame:
    """Strip whitespace from record fields not in ``leave``, reducing arrays to their first element."""
    return records.withColumns(
        {
            field.name: strip_text(
                F.get(field.name, 0)
                if isinstance(field.dataType, ArrayType)
                else field.name
            )
            for field in records.schema
            if field.name in FIELDS and field.name not in leave
        }
    )


def blanks_to_null(
    records: DataFrame, leave: Collection[str] = HEADLINE_FIELDS
) -> DataFrame:
    """Replace empty strings with null in record fields not in ``leave``."""
    return records.withColumns(
        {field: empty_to_null(field) for field in FIELDS if field not in leave}
    )


def drop_incomplete(
    records: DataFrame, required: Collection[str] = ("link", "make")
) -> DataFrame:
    """Drop records in which a required field is null."""
    return records.dropna(subset=list(required))


def drop_blank(records: DataFrame) -> DataFrame:
    """Drop records whose title and price are both null."""
    return records.dropna(how="all", subset=list(HEADLINE_FIELDS))


class RecordStages:
    """A pipeline of record transforms applied in ascending priority, with ties broken by registration order."""

    def __init__(self) -> None:
        self._stages: list[tuple[int, Stage]] = []

    def register(self, priority: int, stage: Stage) -> "RecordStages":
        """Register a transform and return ``self`` for chaining."""
        self._stages.append((priority, stage))
        return self

    def __len__(self) -> int:
        return len(self._stages)

    def __call__(self, records: DataFrame) -> DataFrame:
        for _, stage in sorted(self._stages, key=itemgetter(0)):
            records = records.transform(stage)
        return records
