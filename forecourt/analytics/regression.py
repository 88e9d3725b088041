"""Least-squares regression of log price on age, mileage and features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.analytics.statistics import varies
from forecourt.functions.text import empty_to_null, has_text
from forecourt.operators.linear import solve_conjugate_gradient
from forecourt.operators.listings import has_price_model_inputs
from forecourt.sources.scratch import materialize

EFFECT_FIELDS = ("make", "fuel", "transmission", "body_style")
BASE_YEAR = 2015

# Year and mileage are treated as collinear if 1 minus their squared correlation is below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_depreciation_rates(listings: DataFrame, min_listings: int = 10) -> DataFrame:
    """Regress log price jointly on year of first use and mileage (per 10,000 km) for each car model.

    The fit is null if the solution is not unique or the price is constant.
    """
    log_price = F.log("price_num")
    year = F.col("year_num") - BASE_YEAR
    km = F.col("km_num") / 10_000
    moments = (
        listings.filter(has_price_model_inputs() & has_text("make", "model"))
        .groupBy("make", "model")
        .agg(
            F.count("*").alias("n_listings"),
            (varies("price_num") & varies("year_num") & varies("km_num")).alias(
                "all_vary"
            ),
            F.var_pop(year).alias("yy"),
            F.var_pop(km).alias("kk"),
            F.var_pop(log_price).alias("pp"),
            F.covar_pop(year, km).alias("yk"),
            F.covar_pop(year, log_price).alias("yp"),
            F.covar_pop(km, log_price).alias("kp"),
        )
    )
    yy, kk, pp, yk, yp, kp = map(F.col, ("yy", "kk", "pp", "yk", "yp", "kp"))
    determinant = F.when(
        F.col("all_vary") & (yk * yk < (1 - _COLLINEARITY_TOLERANCE) * yy * kk),
        yy * kk - yk * yk,
    )
    year_coef = (yp * kk - kp * yk) / determinant
    km_coef = (kp * yy - yp * yk) / determinant
    return moments.filter(F.col("n_listings") >= min_listings).select(
        "make",
        "model",
        "n_listings",
        year_coef.alias("per_year"),
        km_coef.alias("per_10000_km"),
        F.try_divide(year_coef * yp + km_coef * kp, pp).alias("r_squared"),
    )


def fit_price_feature_effects(
    listings: DataFrame, fields: Sequence[str] = EFFECT_FIELDS, penalty: float = 1.0
) -> DataFrame:
    """Estimate the price multiplier for each field value, one year and 100,000 km, holding the rest constant.

    Fits a ridge regression with an unpenalised intercept. One pass aggregates the listings into sparse normal
    equations, whose size depends only on the number of distinct field values. These are solved as DataFrames.
    """
    equations = materialize(
        _build_normal_equations(
            listings.filter(has_price_model_inputs()), fields, penalty
        ),
        "normal-equations",
    )
    terms = equations.filter(F.col("i") == F.col("j")).select(
        "i", "feature", "feature_value", "target"
    )
    coefficients = solve_conjugate_gradient(
        equations.select("i", "j", F.col("product").alias("entry")), terms
    )
    return coefficients.select(
        "feature", "feature_value", F.exp("solution").alias("price_factor")
    )


def _build_normal_equations(
    listings: DataFrame, fields: Sequence[str], penalty: float
) -> DataFrame:
    """Return the penalised X'X entry (``product``) for terms ``i``, ``j`` and the X'y entry (``target``) for ``i``.

    Sums are pre-aggregated per combination of field values, then exploded to term pairs.
    """
    numeric_features = {
        "intercept": F.lit(1.0),
        "year": F.col("year_num") - float(BASE_YEAR),
        "km": F.col("km_num") / 100_000,
    }
    variables = [*numeric_features.values(), F.log("price_num")]
    sums = F.array(
        *(
            F.array(*(F.sum(a * b) for b in variables))
            for a in numeric_features.values()
        )
    )
    partial_sums = listings.groupBy(
        *(empty_to_null(field).alias(field) for field in fields)
    ).agg(sums.alias("sums"))

    def build_term(feature: str, value: Column, variable_index: int) -> Column:
        term_id = F.xxhash64(F.lit(feature), value).alias("id")
        return F.struct(
            term_id,
            F.lit(feature).alias("feature"),
            value.alias("feature_value"),
            F.lit(variable_index).alias("factor"),
        )

    # An active indicator variable equals 1, so it reuses the intercept's sums at index 0.
    terms = F.array_compact(
        F.array(
            *(
                build_term(name, F.lit(None).cast("string"), index)
                for index, name in enumerate(numeric_features)
            ),
            *(
                F.when(F.col(field).isNotNull(), build_term(field, F.col(field), 0))
                for field in fields
            ),
        )
    )
    term_a_sums = F.col("sums")[F.col("a.factor")]
    is_penalised = (F.col("i") == F.col("j")) & (F.col("feature") != "intercept")
    return (
        partial_sums.withColumn("a", F.explode(terms))
        .withColumn("b", F.explode(terms))
        .groupBy(
            F.col("a.id").alias("i"),
            F.col("b.id").alias("j"),
            "a.feature",
            "a.feature_value",
        )
        .agg(
            F.sum(term_a_sums[F.col("b.factor")]).alias("product"),
            F.sum(term_a_sums[len(numeric_features)]).alias("target"),
        )
        .withColumn(
            "product", F.col("product") + F.when(is_penalised, penalty).otherwise(0.0)
        )
    )
