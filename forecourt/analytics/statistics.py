"""Exploratory statistics: distributions, correlations and associations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.reshape import stack_columns
from forecourt.functions.text import has_text
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.quantiles import (
    exact_sum,
    group_quantiles,
    mean_ranks,
    value_counts,
)
from forecourt.records import CATEGORY_FIELDS
from forecourt.sources.constants import literal_dataframe
from forecourt.sources.scratch import materialize

MEASURES = {"price": "price_num", "km": "km_num", "year": "year_num"}


def varies(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max because floating-point error can give a constant column a non-zero variance.
    """
    return F.min(value) < F.max(value)


def correlation(a: str, b: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null (not NaN or an error) if either is constant."""
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(
        varies(a) & varies(b), coefficient / F.greatest(F.abs(coefficient), F.lit(1.0))
    )


def regress_price_on_km(listings: DataFrame) -> DataFrame:
    """Compute the price-mileage correlation and least-squares slope (price per kilometre) for each make."""
    slope = F.when(varies("price_num"), F.regr_slope("price_num", "km_num")).otherwise(
        0.0
    )
    return (
        listings.dropna(subset=["price_num", "km_num"])
        .groupBy("make")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("price_num", "km_num").alias("correlation"),
            F.when(varies("km_num"), slope).alias("slope"),
        )
    )


def compute_numeric_summary(listings: DataFrame) -> DataFrame:
    """Compute the range, mean, standard deviation and exact quartiles of price, mileage and year."""
    values = _materialize_measures(listings).unpivot(
        [], list(MEASURES), "measure_name", "number"
    )
    summary = group_quantiles(
        values, ["measure_name"], "number", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    std_devs = values.groupBy("measure_name").agg(
        F.stddev_samp("number").alias("std_dev")
    )
    measure_names = literal_dataframe(
        listings.sparkSession, ["measure_name"], [[name] for name in MEASURES]
    )
    return measure_names.join(
        summary.join(std_devs, "measure_name"), "measure_name", "left"
    ).select(
        "measure_name",
        F.zeroifnull("n_values").alias("n_values"),
        F.zeroifnull(F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        *("min_value", "max_value", "mean_value", "std_dev", "q1", "q2", "q3"),
    )


def compute_numeric_correlations(listings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of price, mileage and year, using exact ranks."""
    label_columns = ["measure_a", "measure_b"]
    column_pairs = list(combinations(MEASURES, 2))
    pairs = _explode_column_pairs(
        _materialize_measures(listings), column_pairs
    ).dropna()
    unpivoted = pairs.select(
        "pair", stack_columns({"a": F.col("a"), "b": F.col("b")}, "side", "number")
    )
    ranks = materialize(
        mean_ranks(
            value_counts(unpivoted, ["pair", "side"], "number"), ["pair", "side"]
        ),
        "ranks",
    )
    for side in ("a", "b"):
        side_ranks = (
            ranks.filter(F.col("side") == side)
            .select("pair", "value", "rank")
            .toDF("pair", side, f"rank_{side}")
        )
        pairs = salted_lookup_join(pairs, side_ranks, ["pair", side])
    coefficients = pairs.groupBy("pair").agg(
        F.count("*").alias("n_pairs"),
        correlation("a", "b").alias("pearson"),
        correlation("rank_a", "rank_b").alias("spearman"),
    )
    return _label_column_pairs(coefficients, label_columns, column_pairs).fillna(
        0, ["n_pairs"]
    )


def compute_feature_association(
    listings: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Compute chi-square and Cramer's V for each pair of categorical fields, over listings with both populated."""
    column_pairs = list(combinations(sorted(fields), 2))
    observed = (
        _explode_column_pairs(listings, column_pairs)
        .filter(has_text("a", "b"))
        .groupBy("pair", "a", "b")
        .agg(F.count("*").alias("n"))
    )
    cells = with_marginals = materialize(observed, "contingency")
    for name, keys in {
        "n_a": ["pair", "a"],
        "n_b": ["pair", "b"],
        "n_listings": ["pair"],
    }.items():
        with_marginals = salted_lookup_join(
            with_marginals, cells.groupBy(*keys).agg(F.sum("n").alias(name)), keys
        )

    # Each unobserved cell contributes its expected count to chi-square. These sum to the total minus the
    # expected counts of the observed cells, so the dense contingency table is never built.
    n, total = F.col("n"), F.col("n_listings")
    marginal_product = F.col("n_a").cast("decimal(19,0)") * F.col("n_b")
    expected = marginal_product.cast("double") / total
    unobserved_term = (
        total.cast("decimal(19,0)") * total - exact_sum(marginal_product)
    ).cast("double") / total
    chi_square_stats = with_marginals.groupBy("pair", "n_listings").agg(
        F.count_distinct("a").alias("n_values_a"),
        F.count_distinct("b").alias("n_values_b"),
        (F.sum((n - expected) ** 2 / expected) + unobserved_term).alias("chi_square"),
    )
    min_dof = F.least("n_values_a", "n_values_b") - 1
    associations = chi_square_stats.withColumns(
        {
            "chi_square": F.when(min_dof > 0, F.col("chi_square")),
            "cramers_v": F.sqrt(F.try_divide(F.col("chi_square") / total, min_dof)),
        }
    )
    return _label_column_pairs(
        associations, ["field_a", "field_b"], column_pairs
    ).fillna(0, ["n_listings", "n_values_a", "n_values_b"])


def _materialize_measures(listings: DataFrame) -> DataFrame:
    measure_columns = (
        F.col(column).cast("bigint").alias(name) for name, column in MEASURES.items()
    )
    return materialize(listings.select(*measure_columns), "measures")


def _explode_column_pairs(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Explode each row into one row per column pair, with the ``pair`` index and its values ``a`` and ``b``."""
    pair_structs = (
        F.struct(F.lit(index).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
        for index, (a, b) in enumerate(column_pairs)
    )
    return df.select(F.inline(F.array(*pair_structs)))


def _label_column_pairs(
    results: DataFrame,
    label_columns: Sequence[str],
    column_pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Replace each ``pair`` index with its two column names, including pairs that have no result."""
    labels = literal_dataframe(
        results.sparkSession,
        ["pair", *label_columns],
        [(index, *pair) for index, pair in enumerate(column_pairs)],
    )
    return labels.join(results, "pair", "left").drop("pair")
