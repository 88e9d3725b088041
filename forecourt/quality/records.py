"""Profile, validate and clean scraped records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import (
    default_empty,
    empty_to_null,
    fold_spelling,
    has_text,
    strip_text,
    to_number,
)
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import lookup_join, salted_lookup_join
from forecourt.operators.listings import NUMERIC_COLUMNS
from forecourt.records import CATEGORY_FIELDS, FIELDS
from forecourt.sources.constants import literal_dataframe
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import require_columns

REQUIRED_FIELDS = ("title", "make", "model", "price")


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, or null if there is none. Ties go to the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def profile_fields(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Compute each field's missing count (null or ''), distinct count and most frequent value."""
    values = records.unpivot([], list(fields), "field_name", "value")
    counts = values.groupBy("field_name", empty_to_null("value").alias("value")).agg(
        F.count("*").alias("n")
    )
    profiles = counts.groupBy("field_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        most_frequent_value("value", "n").alias("top_value"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_count"),
    )
    field_names = literal_dataframe(
        records.sparkSession, ["field_name"], [[field] for field in fields]
    )
    return field_names.join(profiles, "field_name", "left").fillna(0)


def split_by_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, invalid). Invalid rows list their 'missing' or 'not_a_number' fields in ``problems``."""
    require_columns(records, FIELDS, "the table of records")
    numeric_types = dict(NUMERIC_COLUMNS.values())

    def validate_field(field: str) -> Column:
        when_blank = F.when(
            default_empty(strip_text(field)) == "",
            "missing" if field in REQUIRED_FIELDS else None,
        )
        if field not in numeric_types:
            return when_blank
        return F.when(
            to_number(field, numeric_types[field]).isNull(),
            when_blank.otherwise("not_a_number"),
        )

    errors = {
        field: validate_field(field)
        for field in FIELDS
        if field in (*REQUIRED_FIELDS, *numeric_types)
    }
    checks = (
        F.struct(
            F.lit(field).alias("field_name"),
            error.alias("problem"),
            F.col(field).alias("raw_value"),
        )
        for field, error in errors.items()
    )
    failed_checks = F.filter(
        F.array(*checks), lambda check: check["problem"].isNotNull()
    )
    is_valid = F.coalesce(*errors.values()).isNull()
    return records.filter(is_valid), records.filter(~is_valid).withColumn(
        "problems", failed_checks
    )


def build_spelling_map(
    listings: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Map each category value to its most frequent spelling, ignoring case, spaces and punctuation."""
    spellings = listings.unpivot([], list(fields), "field_name", "spelling")
    counts = materialize(
        spellings.groupBy("field_name", "spelling").agg(
            F.count("*").alias("n_listings")
        ),
        "spellings",
    )
    normalized = counts.withColumn("folded", fold_spelling("spelling")).filter(
        F.col("folded") != ""
    )
    canonical = normalized.groupBy("field_name", "folded").agg(
        most_frequent_value("spelling", "n_listings").alias("usual_spelling")
    )
    return lookup_join(normalized, canonical, ["field_name", "folded"]).select(
        "field_name", "spelling", "usual_spelling", "n_listings"
    )


def fill_from_title(listings: DataFrame) -> DataFrame:
    """Infer a missing make or model from the longest known make and model that prefixes the listing's title.

    Each title is expanded into the prefixes that end on a word boundary and have the length of a known name.
    This keeps the lookup an equi-join, regardless of the number of names or the length of the titles.
    """
    cars = materialize(listings.select("link", "title", "make", "model"), "titled-cars")
    is_complete = has_text("make", "model")
    known_models = (
        cars.filter(is_complete)
        .select("make", "model")
        .distinct()
        .toDF("filled_make", "filled_model")
    )
    known_models = known_models.withColumn(
        "name", F.concat_ws(" ", "filled_make", "filled_model")
    )

    incomplete = cars.filter(~is_complete).withColumn(
        "lengths", known_models.agg(F.collect_set(F.length("name"))).scalar()
    )
    prefix_lengths = F.filter(
        "lengths",
        lambda length: F.substr(F.concat("title", F.lit(" ")), length + 1, F.lit(1))
        == " ",
    )
    prefixes = incomplete.withColumn(
        "name",
        F.explode_outer(
            F.transform(prefix_lengths, lambda length: F.left("title", length))
        ),
    )
    is_consistent = [
        ~has_text(field) | (F.col(field) == F.col(f"filled_{field}"))
        for field in ("make", "model")
    ]
    is_match = F.col("filled_make").isNotNull() & is_consistent[0] & is_consistent[1]
    scored_match = F.when(
        is_match,
        F.struct(
            F.length("name"), F.length("filled_make"), "filled_make", "filled_model"
        ),
    )
    candidates = salted_lookup_join(
        prefixes, known_models, ["name"], "left"
    ).withColumn("fit", scored_match)
    best_matches = first_per_key(candidates, ["link"], [F.desc("fit")])
    return best_matches.select("link", "title", "fit.filled_make", "fit.filled_model")


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Fill missing makes and models from the title, then map each category value to its canonical spelling."""
    cars = materialize(listings, "untidy-listings")
    fill_exprs = {
        field: F.coalesce(f"filled_{field}", field) for field in ("make", "model")
    }
    filled = cars.join(
        materialize(fill_from_title(cars).drop("title"), "names"), "link", "left"
    ).withColumns(fill_exprs)
    variants = materialize(
        build_spelling_map(filled).filter(F.col("spelling") != F.col("usual_spelling")),
        "variants",
    )
    for field in CATEGORY_FIELDS:
        field_variants = variants.filter(F.col("field_name") == field).select(
            F.col("spelling").alias(field), "usual_spelling"
        )
        joined = salted_lookup_join(filled, field_variants, [field], "left")
        filled = joined.withColumn(field, F.coalesce("usual_spelling", field)).select(
            *cars.columns
        )
    return filled
