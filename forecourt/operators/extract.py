"""Extract records from listing pages without a shuffle.

Extraction has two steps. A ``with_*_texts`` function replaces ``html`` with the raw ``titles``, ``prices``,
``labels`` and ``values`` of each page, then ``to_records`` converts those into the thirteen record fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.pages import DETAIL_CLASSES, detail_texts
from forecourt.functions.text import amount_text, default_empty, strip_text
from forecourt.functions.urls import domain_suffixes, url_host
from forecourt.operators.dedup import first_per_key
from forecourt.operators.joins import salted_lookup_join
from forecourt.operators.selectors import with_matches
from forecourt.records import LABELLED_FIELDS
from forecourt.site import DEFAULT_LABELS, DETAIL_LAYOUT, DetailLayout
from forecourt.sources.scratch import materialize


def extract_listings(
    pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract one record per page, preceded by the ``keep`` columns. Supports streaming DataFrames."""
    return to_records(with_page_texts(pages, layout), layout.labels, keep)


def with_page_texts(
    pages: DataFrame, layout: DetailLayout = DETAIL_LAYOUT
) -> DataFrame:
    """Replace ``html`` with the text selected by the layout. Class-only layouts are parsed without XPath."""
    if layout.xpaths:
        return with_matches(pages, layout.selectors())
    return _with_texts(pages, F.lit([getattr(layout, name) for name in DETAIL_CLASSES]))


def _with_texts(pages: DataFrame, classes: Column) -> DataFrame:
    return (
        pages.withColumn("html", detail_texts("html", classes))
        .select("*", "html.*")
        .drop("html")
    )


def page_title() -> Column:
    """Return the first title with whitespace stripped, or '' if there is none."""
    return default_empty(strip_text(F.get("titles", 0)))


def page_price() -> Column:
    """Return the amount from the first price string, or '' if there is none."""
    return default_empty(amount_text(F.get("prices", 0)))


def with_stripped_features(texts: DataFrame) -> DataFrame:
    """Strip whitespace from every element of ``labels`` and ``values``."""
    return texts.withColumns(
        {
            name: F.transform(name, lambda text: strip_text(text))
            for name in ("labels", "values")
        }
    )


def value_in_item(pos: Column) -> Column:
    """Return the first value in the same item as the label at ``pos``, or null if that item has none."""
    return F.get(
        "values",
        F.array_position("value_blocks", F.get("label_blocks", pos)).cast("int") - 1,
    )


def realign_features(texts: DataFrame) -> DataFrame:
    """Align each label with the value from its own item, so empty or split values do not shift later pairs."""
    item_values = F.transform("labels", lambda _, pos: value_in_item(pos))
    matched_labels = F.filter("labels", lambda _, pos: value_in_item(pos).isNotNull())
    realigned = texts.withColumns(
        {"labels": matched_labels, "values": F.array_compact(item_values)}
    )
    return realigned.drop("label_blocks", "value_blocks")


def to_records(
    texts: DataFrame,
    labels: Mapping[str, Column | str] = DEFAULT_LABELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert extracted page text to records. ``labels`` maps each field to its label, as a string or a column.

    Labels and values are paired by position on the page. If a label repeats, its last pair is used.
    """
    n_pairs = F.least(F.size("labels"), F.size("values"))
    reversed_pairs = texts.withColumns(
        {
            "labels": F.reverse(
                F.transform(
                    F.slice("labels", 1, n_pairs), lambda label: strip_text(label)
                )
            ),
            "values": F.reverse(F.slice("values", 1, n_pairs)),
        }
    )

    def get_field_value(field: str) -> Column:
        position = F.array_position("labels", F.lit(labels.get(field)).cast("string"))
        return strip_text(F.get("values", position.cast("int") - 1)).alias(field)

    return reversed_pairs.select(
        *keep,
        page_title().alias("title"),
        page_price().alias("price"),
        *map(get_field_value, LABELLED_FIELDS),
        F.col("url").alias("link"),
    )


def zip_features(texts: DataFrame) -> DataFrame:
    """Zip each page's labels and values into one row per pair, truncating to the shorter array.

    ``is_last`` marks the last pair of each label on its page.
    """
    n_pairs = F.least(F.size("labels"), F.size("values"))
    paired = with_stripped_features(texts).withColumn(
        "labels", F.slice("labels", 1, n_pairs)
    )

    def build_pair(label: Column, pos: Column) -> Column:
        is_last = ~F.array_contains(F.slice("labels", pos + 2, F.size("labels")), label)
        value = F.get("values", pos)
        return F.struct(
            pos.alias("pos"),
            label.alias("label_text"),
            value.alias("value_text"),
            is_last.alias("is_last"),
        )

    return paired.select("page_id", F.inline(F.transform("labels", build_pair)))


def map_features(
    pairs: DataFrame, labels: Mapping[str, str] = DEFAULT_LABELS
) -> DataFrame:
    """Map each pair's label to its ``field_name``. ``is_final`` marks the pairs used in the record."""
    label_to_field = F.map_from_arrays(
        F.lit(list(labels.values())), F.lit(list(labels))
    )
    mapped = pairs.withColumn(
        "field_name", F.try_element_at(label_to_field, F.col("label_text"))
    )
    return mapped.withColumn(
        "is_final", F.col("is_last") & F.col("field_name").isNotNull()
    ).drop("is_last")


def pivot_features(pairs: DataFrame) -> DataFrame:
    """Pivot mapped pairs to one row per page, keeping the last value of each field."""
    last_values = (
        F.max_by(
            "value_text", F.when(F.col("field_name") == field, F.col("pos"))
        ).alias(field)
        for field in LABELLED_FIELDS
    )
    return pairs.groupBy("page_id").agg(*last_values)


def with_site_profiles(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join each page to the site profile with the longest domain suffix matching its host.

    Profiles are matched once per host. The result is materialized so that Spark knows its size and can
    broadcast it when it is small, instead of shuffling the page HTML.
    """
    pages_with_host = pages.withColumn("page_host", url_host("url"))
    domains = (
        pages_with_host.select("page_host")
        .distinct()
        .withColumn("site_host", F.explode(domain_suffixes("page_host")))
    )
    host_profiles = first_per_key(
        domains.join(profiles, "site_host"),
        ["page_host"],
        [F.length("site_host").desc()],
    )
    return salted_lookup_join(
        pages_with_host,
        materialize(host_profiles, "host-profiles"),
        ["page_host"],
        "left",
    )


def extract_by_profile(
    profiled_pages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract one record per page that has a profile, processing all sites in a single pass."""
    texts = _with_texts(
        profiled_pages.filter(F.col("site_host").isNotNull()), F.array(*DETAIL_CLASSES)
    )
    return to_records(
        texts, {field: F.col(f"{field}_label") for field in LABELLED_FIELDS}, keep
    )
