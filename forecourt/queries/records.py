"""Queries that clean, cast, validate and repair records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import cleaning
from forecourt.operators.listings import with_numeric_columns
from forecourt.plans.listing_tables import validate_records
from forecourt.quality import records
from forecourt.queries import sql
from forecourt.queries.inputs import load_feed, load_listings
from forecourt.records import CATEGORY_FIELDS, FIELDS, LABELLED_FIELDS
from forecourt.sources.scratch import scratch_dir
from forecourt.sources.tables import read_table

_LIST_FIELDS = (*LABELLED_FIELDS, "link")


def clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each array field of the raw records with its first element, trimmed."""
    return cleaning.clean_fields(read_table(spark, data_dir, "raw_records"))


CLEAN_FIELDS_SQL = f"""
SELECT record_id, title, price, {", ".join(sql.stripped(f"{name}[1]") + f" AS {name}" for name in _LIST_FIELDS)}
FROM raw_records
"""


def record_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three stages in priority order: clean fields, convert blanks to null and drop incomplete records."""
    stages = (
        cleaning.RecordStages()
        .register(500, cleaning.drop_incomplete)
        .register(300, cleaning.clean_fields)
        .register(400, cleaning.blanks_to_null)
    )
    return stages(read_table(spark, data_dir, "raw_records"))


RECORD_STAGES_SQL = f"""
SELECT record_id, title, price, {", ".join(f"nullif({name}, '') AS {name}" for name in _LIST_FIELDS)}
FROM ({CLEAN_FIELDS_SQL}) WHERE link <> '' AND make <> ''
"""


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with numeric price, mileage and year columns added."""
    return with_numeric_columns(load_feed(spark, data_dir).select("row_id", *FIELDS))


TYPED_LISTINGS_SQL = (
    f"SELECT row_id, {sql.RECORD_COLUMNS}, {sql.NUMERIC_COLUMNS} FROM listing_feed"
)


def listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined records, and return one row per validation error."""
    quarantine = validate_records(
        load_feed(spark, data_dir), scratch_dir(spark, "validated")
    ).read("quarantine")
    return quarantine.select("row_id", F.inline("problems"), "link")


LISTING_VALIDATION_SQL = f"""
WITH checks AS (
    SELECT row_id, link, field_name, raw_value, is_required, is_unreadable,
        coalesce({sql.stripped("raw_value")}, '') = '' AS is_blank
    FROM (SELECT *, {sql.NUMERIC_COLUMNS} FROM listing_feed), LATERAL (VALUES
        ('title', title, true, false), ('make', make, true, false), ('model', model, true, false),
        ('price', price, true, price_num IS NULL), ('km', km, false, km_num IS NULL),
        ('used_since', used_since, false, year_num IS NULL)
    ) AS fields(field_name, raw_value, is_required, is_unreadable)
)
SELECT row_id, field_name, if(is_blank, 'missing', 'not_a_number') AS problem, raw_value, link
FROM checks WHERE if(is_blank, is_required, is_unreadable)
"""


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each feed field."""
    return records.profile_fields(load_feed(spark, data_dir))


PROFILE_LISTINGS_SQL = sql.union_all(f"""
    SELECT '{name}' AS field_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_missing, count(text) AS n_distinct,
        first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
    FROM (SELECT nullif({name}, '') AS text, count(*) AS n FROM listing_feed GROUP BY 1)
    """ for name in FIELDS)


def value_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a categorical value to its most frequent spelling."""
    return records.build_spelling_map(load_listings(spark, data_dir))


VALUE_SPELLINGS_SQL = rf"""
WITH {sql.LISTINGS_CTE}, spellings AS (
    SELECT field_name, spelling, count(*) AS n_listings,
        regexp_replace(lower(spelling), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS folded
    FROM (UNPIVOT listings ON {", ".join(CATEGORY_FIELDS)} INTO NAME field_name VALUE spelling)
    GROUP BY field_name, spelling
)
SELECT field_name, spelling,
    first(spelling) OVER (PARTITION BY field_name, folded ORDER BY n_listings DESC, spelling) AS usual_spelling,
    n_listings
FROM spellings WHERE folded <> ''
"""


def fill_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a missing make or model by matching the title against those of other listings."""
    return records.fill_from_title(load_listings(spark, data_dir))


FILL_FROM_TITLE_SQL = f"""
WITH {sql.LISTINGS_CTE}, names AS (SELECT DISTINCT make, model FROM listings WHERE make <> '' AND model <> '')
SELECT link, title, n.make AS filled_make, n.model AS filled_model
FROM (SELECT * FROM listings WHERE coalesce(make, '') = '' OR coalesce(model, '') = '') l
LEFT JOIN names n ON starts_with(title || ' ', n.make || ' ' || n.model || ' ')
    AND coalesce(l.make, '') IN ('', n.make) AND coalesce(l.model, '') IN ('', n.model)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY length(n.make || n.model) DESC, length(n.make) DESC) = 1
"""


def tidy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated listings with missing makes and models filled from the title and spellings normalized."""
    return records.normalize_listings(load_listings(spark, data_dir).select(*FIELDS))
