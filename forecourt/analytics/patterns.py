"""Automated subgroup discovery: find slices that deviate from the rest of the market.

A slice fixes the values of any number of dimensions. Four metrics are computed per slice, each over all of its listings
that have the required fields:

- ``price_level``: the price premium over all cars of the same year;
- ``price_gap``: the price premium over cars of the same make, model and year;
- ``price_trend``: the change in that gap per 30 days;
- ``supply_trend``: the change in the slice's share of new listings per 30 days.

A finding is scored only on the deviation that its ancestor slices do not explain. A single-value slice is compared with
the whole market, and a multi-value slice with the expectation from its parents (the slices with one value removed), so
an expensive city is reported once, not once per colour.
"""

from collections.abc import Sequence
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.analytics.valuation import with_peer_price
from forecourt.functions.text import empty_to_null
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.quantiles import group_quantiles
from forecourt.records import FEATURE_FIELDS
from forecourt.sources.scratch import materialize

DIMENSIONS = ("make", "city", *FEATURE_FIELDS)
PATTERNS = ("price_level", "price_gap", "price_trend", "supply_trend")

_FINDING_KEYS = ["slice", "kind"]
# Observations are bounded, so one listing contributes at most this much to the evidence score.
_EVIDENCE_PER_LISTING = 3


def find_significant_patterns(
    listings: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    alpha: float = 0.05,
    min_evidence_ratio: float = 0.3,
    max_gap: float = 2.0,
    max_level: float = 8.0,
) -> DataFrame:
    """Rank the significant slices per pattern, plus those reaching ``min_evidence_ratio`` of the evidence threshold.

    ``effect`` and ``expected_effect`` are relative (0.05 is 5%), and ``z_score`` is their difference in standard
    errors. The family-wise error rate among slices with the same number of values is below ``alpha``. This follows
    from Bernstein's inequality, which holds for any sample size, so no minimum slice size is needed.

    To stop placeholder prices from creating spurious patterns, each price is clipped to within a factor of ``max_gap``
    of its peer price and a factor of ``max_level`` of the median price for its year.
    """
    observations = materialize(
        _build_observations(listings, dimensions, log(max_gap), log(max_level)),
        "observations",
    )
    slices = materialize(
        _compute_slice_stats(observations, log(max_gap), log(max_level)), "slices"
    )
    n_tests_by_depth = dict(slices.groupBy(F.size("slice")).count().collect())
    threshold = F.lit(
        [
            log(2 * n_tests_by_depth.get(n, 1) / alpha)
            for n in range(len(dimensions) + 1)
        ]
    )[F.size("slice")]

    # More baselines only widen the expected range, so slices explained by their parents can skip the pairwise check.
    is_reportable = _evidence_score() >= min_evidence_ratio * threshold
    testable = slices.filter(
        _EVIDENCE_PER_LISTING * F.array_max("measures.n") >= threshold
    )
    candidates = materialize(
        _compare_with_parents(testable, slices).filter(is_reportable), "suspect-slices"
    )
    rank_window = Window.partitionBy("kind").orderBy(
        (_evidence_score() / threshold).desc(), "slice"
    )
    return (
        _compare_with_parent_pairs(candidates, slices)
        .filter(is_reportable)
        .select(
            F.lit(list(PATTERNS))[F.col("kind")].alias("pattern"),
            F.row_number().over(rank_window).alias("pattern_rank"),
            F.array_join("slice", " & ").alias("slice"),
            F.col("measure.n").alias("n_listings"),
            F.expm1("measure.estimate").alias("effect"),
            F.expm1(_expected_estimate()).alias("expected_effect"),
            (
                (F.col("measure.estimate") - _expected_estimate())
                / F.sqrt("measure.variance")
            ).alias("z_score"),
            (_evidence_score() >= threshold).alias("is_significant"),
        )
    )


def _expected_estimate() -> Column:
    """Clip the estimate to the expected range, which allows for parent effects being additive or redundant."""
    return F.greatest("lowest", F.least("highest", "measure.estimate"))


def _evidence_score() -> Column:
    """Return the negative log of the Bernstein tail bound for the deviation from the expected estimate."""
    deviation = F.abs(F.col("measure.estimate") - _expected_estimate())
    denominator = (
        2 * F.col("measure.variance") + 2 / 3 * F.col("measure.reach") * deviation
    )
    return F.when(F.col("measure.variance") > 0, deviation * deviation / denominator)


def _build_observations(
    listings: DataFrame, dimensions: Sequence[str], gap_limit: float, level_limit: float
) -> DataFrame:
    """Return one row per listing and available observation: ``arrived`` (in months), ``level`` or ``gap``."""
    slice_values = F.array_compact(
        F.array(
            *(F.concat(F.lit(f"{name}="), empty_to_null(name)) for name in dimensions)
        )
    )
    day = F.unix_date(F.col("scraped_at").cast("date")).alias("day")
    cars = materialize(
        listings.select(
            slice_values.alias("slice"), day, "make", "model", "year_num", "price_num"
        ),
        "cars",
    )
    month = (F.col("day") - F.lit(cars.agg(F.min("day")).first()[0])) / 30

    def clipped_log_ratio(baseline_col: str, limit: float) -> Column:
        return F.greatest(
            F.lit(-limit),
            F.least(F.lit(limit), F.log(F.col("price_num") / F.col(baseline_col))),
        )

    priced = cars.filter(F.col("price_num") > 0)
    year_medians = group_quantiles(
        priced, ["year_num"], "price_num", {"year_price": 0.5}
    ).select("year_num", "year_price")
    with_year_price = salted_lookup_join(
        priced, materialize(year_medians, "year-prices"), ["year_num"]
    )
    observation_dfs = (
        cars.select("slice", month.alias("arrived")),
        with_year_price.select(
            "slice", clipped_log_ratio("year_price", level_limit).alias("level")
        ),
        with_peer_price(cars).select(
            "slice",
            clipped_log_ratio("peer_price", gap_limit).alias("gap"),
            month.alias("month"),
        ),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), observation_dfs
    )


def _compute_slice_stats(
    observations: DataFrame, gap_limit: float, level_limit: float
) -> DataFrame:
    """Compute ``n``, ``estimate``, ``variance`` and ``reach`` (one listing's maximum influence) per slice and pattern.

    Sums are pre-aggregated per full combination of dimension values, then exploded to the slices that contain it.
    """
    arrived, level, gap, month = map(F.col, ("arrived", "level", "gap", "month"))
    market_aggs = (
        F.avg(arrived),
        F.var_pop(arrived),
        F.max(arrived),
        F.var_pop(level),
        F.var_pop(gap),
    )
    market_stats = map(F.lit, observations.agg(*market_aggs).first())
    mean_arrival, arrival_variance, n_months, level_variance, gap_variance = (
        market_stats
    )

    terms = {"arrived": arrived, "level": level, "gap": gap, "month": month}
    terms |= {
        f"n_{name}": term.isNotNull().cast("bigint") for name, term in terms.items()
    }
    terms |= {
        "gap_gap": gap * gap,
        "month_month": month * month,
        "gap_month": gap * month,
    }
    terms["dated_gap"] = F.when(month.isNotNull(), gap)
    partial_sums = observations.groupBy("slice").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    masks = F.sequence(F.lit(0), F.pow(2, F.size("slice")).cast("int") - 1)
    subsets = F.transform(
        masks,
        lambda mask: F.filter("slice", lambda _, index: F.getbit(mask, index) == 1),
    )
    exploded = partial_sums.withColumn("slice", F.explode(subsets))
    sums = exploded.groupBy("slice").agg(*(F.sum(name).alias(name) for name in terms))

    def build_measure(
        count_col: str,
        estimate: Column,
        variance: Column,
        max_influence: Column,
        information: Column,
    ) -> Column:
        variance = F.try_divide(variance, information)
        max_influence = F.try_divide(max_influence, information)
        fields = {
            "n": F.col(count_col),
            "estimate": estimate,
            "variance": variance,
            "reach": max_influence,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    mean = {
        name: F.try_divide(name, f"n_{name}")
        for name in ("arrived", "level", "gap", "month")
    }
    # A slice may have low variance by chance, so use the market variance as a floor.
    slice_gap_variance = F.greatest(
        gap_variance, F.try_divide("gap_gap", "n_gap") - mean["gap"] ** 2
    )
    month_sum_squares = F.round(F.col("month_month") - month * mean["month"], 6)
    slope = F.try_divide(
        F.col("gap_month") - F.col("dated_gap") * mean["month"], month_sum_squares
    )
    max_month_deviation = F.greatest(mean["month"], n_months - mean["month"])
    # A share growing at a constant rate shifts the slice's mean date by that rate times the variance of the dates.
    growth_rate = F.try_divide(mean["arrived"] - mean_arrival, arrival_variance)
    measures = F.array(
        build_measure(
            "n_level",
            mean["level"],
            level_variance,
            F.lit(level_limit),
            F.col("n_level"),
        ),
        build_measure(
            "n_gap", mean["gap"], slice_gap_variance, F.lit(gap_limit), F.col("n_gap")
        ),
        build_measure(
            "n_month",
            slope,
            slice_gap_variance,
            gap_limit * max_month_deviation,
            month_sum_squares,
        ),
        build_measure(
            "n_arrived",
            growth_rate,
            F.lit(1.0),
            n_months,
            F.col("n_arrived") * arrival_variance,
        ),
    )
    return sums.filter(F.greatest("n_arrived", "n_level") > 1).select(
        "slice", measures.alias("measures")
    )


def _join_ancestor_estimates(
    df: DataFrame, slices: DataFrame, *excluded_value_cols: str
) -> DataFrame:
    """Join the ``estimates`` of the ancestor slice formed by removing the values in ``excluded_value_cols``."""
    ancestors = slices.select(
        F.xxhash64("slice").alias("wider"),
        F.col("measures.estimate").alias("estimates"),
    )
    with_join_key = df.withColumn(
        "wider", F.xxhash64(F.array_except("slice", F.array(*excluded_value_cols)))
    )
    return lookup_join(with_join_key, ancestors, ["wider"]).drop("wider")


def _compare_with_parents(candidates: DataFrame, slices: DataFrame) -> DataFrame:
    """Return one ``measure`` per slice and ``kind``, with the slice's ``parents`` and the range of their estimates."""
    parent_rows = _join_ancestor_estimates(
        candidates.select("slice", F.explode("slice").alias("value")), slices, "value"
    )
    slice_id = F.xxhash64("slice").alias("id")
    parents = parent_rows.groupBy(slice_id).agg(
        F.collect_list(F.struct("value", "estimates")).alias("parents")
    )
    with_parents = candidates.select("*", slice_id).join(parents, "id")
    parent_estimates = F.transform(
        "parents", lambda parent: parent["estimates"][F.col("kind")]
    )
    measures = with_parents.select(
        "slice", "parents", F.posexplode("measures").alias("kind", "measure")
    )
    return measures.withColumns(
        {
            "lowest": F.array_min(parent_estimates),
            "highest": F.array_max(parent_estimates),
        }
    )


def _compare_with_parent_pairs(candidates: DataFrame, slices: DataFrame) -> DataFrame:
    """Widen the expected range to cover each parent pair's additive estimate: their sum minus their common ancestor."""
    pairs = candidates.withColumn("one", F.explode("parents")).withColumn(
        "other", F.explode("parents")
    )
    pairs = pairs.filter(F.col("one.value") < F.col("other.value")).select(
        *_FINDING_KEYS, "one", "other"
    )
    left, right, ancestor = (
        F.col(name)[F.col("kind")]
        for name in ("one.estimates", "other.estimates", "estimates")
    )
    sums = _join_ancestor_estimates(pairs, slices, "one.value", "other.value").groupBy(
        *_FINDING_KEYS
    )
    sums = sums.agg(
        F.min(left + right - ancestor).alias("least_sum"),
        F.max(left + right - ancestor).alias("greatest_sum"),
    )
    widened_bounds = {
        "lowest": F.least("lowest", "least_sum"),
        "highest": F.greatest("highest", "greatest_sum"),
    }
    return candidates.join(sums, _FINDING_KEYS, "left").withColumns(widened_bounds)
