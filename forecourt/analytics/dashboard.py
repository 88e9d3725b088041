"""Tables for an interactive dashboard: panels, a drill-down cube, saved filters and a sample for plotting."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import sqrt
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.prices import (
    price_band,
    compute_price_stats,
    compute_stats_from_counts,
)
from forecourt.functions.reshape import stack_columns
from forecourt.functions.sampling import uniform_hash
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.quantiles import value_counts
from forecourt.records import CSV_HEADERS, FIELDS
from forecourt.sources.constants import literal_dataframe
from forecourt.sources.scratch import materialize

_PANEL_FIELDS = ("make", "city", "fuel", "transmission", "body_style", "used_since")
PANELS = (*(CSV_HEADERS[field] for field in _PANEL_FIELDS), "Price", "All")

# Saved filter column -> the listing column it applies to.
_CATEGORICAL_FILTERS = {
    "makes": "make",
    "cities": "city",
    "body_styles": "body_style",
    "fuels": "fuel",
}
_LOWER_BOUNDS = {"price_min": "price_num", "year_min": "year_num"}
_UPPER_BOUNDS = {"price_max": "price_num", "year_max": "year_num", "km_max": "km_num"}


def build_dashboard_panels(listings: DataFrame) -> DataFrame:
    """Compute price statistics for every ``item`` in each of the ``PANELS``."""
    items = (
        *map(F.col, _PANEL_FIELDS),
        price_band().cast("string"),
        F.lit(None).cast("string"),
    )
    keys = ["panel", "item"]
    return compute_price_stats(
        listings.select("price_num", stack_columns(dict(zip(PANELS, items)), *keys)),
        keys,
    )


def dashboard_cube(
    listings: DataFrame, dimensions: Sequence[str] = ("make", "city", "fuel")
) -> DataFrame:
    """Compute price statistics for every grouping set. ``gid`` is a bitmask of the rolled-up dimensions."""
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    masked_dims = {
        name: F.when(F.getbit("gid", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(dimensions[::-1])
    }
    keys = [*dimensions, "gid"]
    base_counts = value_counts(listings, dimensions, "price_num")
    counts = (
        base_counts.withColumn("gid", grouping_ids)
        .withColumns(masked_dims)
        .groupBy(*keys, "value")
        .agg(F.sum("n").alias("n"))
    )
    return compute_stats_from_counts(counts, keys)


def compute_slice_stats(
    listings: DataFrame,
    allowed_values: Mapping[str, Sequence[str]] | None = None,
    ranges: Mapping[str, tuple[int | None, int | None]] | None = None,
) -> DataFrame:
    """Return one row of price statistics for listings that match all value filters and inclusive ranges."""
    conditions = [
        F.col(column).isin(list(values))
        for column, values in (allowed_values or {}).items()
        if values
    ]
    conditions += [
        F.col(column) >= low
        for column, (low, _) in (ranges or {}).items()
        if low is not None
    ]
    conditions += [
        F.col(column) <= high
        for column, (_, high) in (ranges or {}).items()
        if high is not None
    ]
    filtered = listings.filter(reduce(and_, conditions, F.lit(True))).withColumn(
        "filter_id", F.lit("only")
    )
    single_filter = literal_dataframe(listings.sparkSession, ["filter_id"], [["only"]])
    return _aggregate_by_filter(single_filter, filtered).drop("filter_id")


def dashboard_slices(listings: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute price statistics for every saved filter in one pass over the listings.

    Each filter is indexed by the values of its first non-empty categorical field or, if it has none, by the
    log2 price buckets (octaves) it covers. Listings are joined to this index, so the remaining predicates
    are evaluated only for candidate filters.
    """
    index = materialize(
        filters.withColumn("entry", F.explode(_filter_index_keys())), "filter-index"
    )
    index_keys = [
        _index_key(field, F.col(field)) for field in _CATEGORICAL_FILTERS.values()
    ] + [_index_key("octave", _price_bit_length("price_num"))]
    probes = listings.withColumn(
        "entry", F.explode(F.array_compact(F.array(*index_keys)))
    )
    conditions = [
        *(
            ~_has_selection(filter_col) | F.array_contains(filter_col, F.col(field))
            for filter_col, field in _CATEGORICAL_FILTERS.items()
        ),
        *(
            F.col(bound).isNull() | (F.col(field) >= F.col(bound))
            for bound, field in _LOWER_BOUNDS.items()
        ),
        *(
            F.col(bound).isNull() | (F.col(field) <= F.col(bound))
            for bound, field in _UPPER_BOUNDS.items()
        ),
    ]
    return _aggregate_by_filter(
        filters,
        salted_lookup_join(probes, index, ["entry"]).filter(reduce(and_, conditions)),
    )


def _aggregate_by_filter(filters: DataFrame, matches: DataFrame) -> DataFrame:
    stats = lookup_join(
        filters.select("filter_id"),
        compute_price_stats(matches, ["filter_id"]),
        ["filter_id"],
        "left",
    )
    return stats.fillna(0, ["n_listings", "n_priced"])


def _filter_index_keys() -> Column:
    def build_categorical_keys(filter_col: str) -> Column:
        index_keys = F.transform(
            F.array_distinct(filter_col),
            lambda value: _index_key(_CATEGORICAL_FILTERS[filter_col], value),
        )
        return F.when(_has_selection(filter_col), index_keys)

    max_bucket = F.when(F.col("price_max").isNull(), 63).otherwise(
        _price_bit_length("price_max")
    )
    price_keys = F.transform(
        F.sequence(_price_bit_length("price_min"), max_bucket),
        lambda bucket: _index_key("octave", bucket),
    )
    return F.coalesce(*map(build_categorical_keys, _CATEGORICAL_FILTERS), price_keys)


def _index_key(field: str, value: Column) -> Column:
    return F.concat(F.lit(f"{field}="), value.cast("string"))


def _price_bit_length(price_col: str) -> Column:
    """Return the bit length of the price, or 1 if it is null."""
    return F.length(F.bin(F.greatest(price_col, F.lit(0))))


def _has_selection(filter_col: str) -> Column:
    return F.zeroifnull(F.array_size(filter_col)) > 0


def sample_listings_by_make(
    listings: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` listings per make. Each make's sample weights sum to its listing count."""
    records = materialize(listings.select(*FIELDS), "sample-frame")
    make_counts = materialize(
        records.groupBy("make").agg(F.count("*").alias("n")), "make-sizes"
    )
    # Keep the smallest hashes. Only rows below the threshold are sorted; the probability of too few is under 1e-30.
    sample_hash = uniform_hash("link", seed)
    threshold = (size + 12 * sqrt(size) + 140) / F.col("n")
    candidates = salted_lookup_join(records, make_counts, ["make"]).filter(
        sample_hash < threshold
    )
    sampled = top_k_per_key(candidates, ["make"], [sample_hash, "link"], size, "place")
    return sampled.select(
        *FIELDS, F.greatest(F.col("n") / size, F.lit(1.0)).alias("sample_weight")
    )
