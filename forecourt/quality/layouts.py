"""Detect layout drift in a site's pages and suggest replacement selectors.

All public functions except ``suggest_replacement_selectors`` take the output of ``extract.with_page_texts``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.pages import texts_with_selectors
from forecourt.functions.text import amount_text, has_text, strip_text, to_number
from forecourt.functions.urls import url_host
from forecourt.operators.dedup import top_k_per_key
from forecourt.operators.extract import (
    page_title,
    to_records,
    value_in_item,
    with_page_texts,
    with_stripped_features,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.runs import with_last_known_values
from forecourt.quality.records import most_frequent_value
from forecourt.records import HEADLINE_FIELDS
from forecourt.site import DEFAULT_LABELS, DETAIL_LAYOUT, DetailLayout
from forecourt.sources.scratch import materialize

KNOWN_LABELS = tuple(DEFAULT_LABELS.values())


def selector_health(texts: DataFrame) -> DataFrame:
    """Count the pages each selector matches per run and host, with the current and previous price match rates."""
    counts = texts.groupBy("run_id", url_host("url").alias("site_host")).agg(
        F.count("*").alias("n_pages"),
        F.count_if(page_title() != "").alias("n_title"),
        F.count_if(strip_text(F.get("prices", 0)) != "").alias("n_price"),
        F.count_if(F.size("labels") > 0).alias("n_labelled"),
        F.count_if(F.size("labels") != F.size("values")).alias("n_uneven"),
    )
    rates = counts.withColumn("price_rate", F.col("n_price") / F.col("n_pages"))
    return rates.withColumn(
        "previous_price_rate",
        F.lag("price_rate").over(Window.partitionBy("site_host").orderBy("run_id")),
    )


def misaligned_features(
    texts: DataFrame, known_labels: Collection[str] = KNOWN_LABELS
) -> DataFrame:
    """Find labels whose positionally paired value differs from the first value in the label's own item."""

    def pair_values(label: Column, pos: Column) -> Column:
        by_position = F.get("values", pos)
        by_item = value_in_item(pos)
        return F.struct(
            label.alias("label"),
            by_position.alias("positional_value"),
            by_item.alias("block_value"),
        )

    def get_last_values(label: Column) -> Column:
        def get_last_non_null(field: str) -> Column:
            paired = F.filter(
                "readings",
                lambda entry: (entry["label"] == label) & entry[field].isNotNull(),
            )
            return F.try_element_at(paired, F.lit(-1))[field].alias(field)

        return F.struct(
            label.alias("label_text"),
            get_last_non_null("positional_value"),
            get_last_non_null("block_value"),
        )

    def is_mismatch(entry: Column) -> Column:
        return ~entry["positional_value"].eqNullSafe(entry["block_value"])

    pages = with_stripped_features(texts).select(
        "page_id", "url", F.transform("labels", pair_values).alias("readings")
    )
    mismatches = F.when(
        F.exists("readings", is_mismatch),
        F.filter(F.transform(F.lit(list(known_labels)), get_last_values), is_mismatch),
    )
    return pages.select("page_id", "url", F.inline(mismatches)).select(
        "page_id", "label_text", "url", "positional_value", "block_value"
    )


def unknown_labels(
    texts: DataFrame, known_labels: Collection[str] = KNOWN_LABELS
) -> DataFrame:
    """Report each unmapped label with its page and URL counts, first run and most frequent value."""

    def build_occurrence(label: Column, pos: Column) -> Column:
        is_first = F.array_position("labels", label) == pos + 1
        return F.struct(
            label.alias("label_text"),
            F.get("values", pos).alias("value"),
            is_first.alias("is_first"),
        )

    unknown = F.filter(
        F.transform("labels", build_occurrence),
        lambda entry: ~entry["label_text"].isin(list(known_labels)),
    )
    occurrences = materialize(
        with_stripped_features(texts).select("run_id", "url", F.inline(unknown)),
        "unknown-labels",
    )
    label_stats = occurrences.groupBy("label_text").agg(
        F.count_if("is_first").alias("n_pages"),
        F.count_distinct("url").alias("n_urls"),
        F.min("run_id").alias("first_run_id"),
    )
    value_counts = occurrences.groupBy("label_text", "value").agg(
        F.count("*").alias("n")
    )
    return label_stats.join(
        value_counts.groupBy("label_text").agg(
            most_frequent_value("value", "n").alias("top_value")
        ),
        "label_text",
    )


def suggest_replacement_selectors(
    pages: DataFrame,
    feed: DataFrame,
    layout: DetailLayout = DETAIL_LAYOUT,
    k: int = 3,
    min_precision: float = 0.5,
    min_recovered: int = 2,
    max_price_change: float = 0.25,
) -> DataFrame:
    """Suggest up to ``k`` XPath selectors per host for each ``part`` of the layout that no longer matches.

    A page is broken for a part if the layout extracts nothing although an earlier run recorded a value for the
    same link. Each text node matching the last known value contributes its selector as a candidate.
    Of the host's ``n_broken`` pages, a candidate matches text on ``n_selected`` and returns the last known value
    on ``n_recovered``. ``precision`` is ``n_recovered / n_selected``, so real price changes keep it below 1.

    A candidate ``is_usable`` if it meets both ``min_precision`` and ``min_recovered``; for the precision check,
    a price within ``max_price_change`` counts as correct. A usable selector can be added to a layout's
    ``xpaths``, keyed by its part.
    """
    broken_pages = materialize(
        _find_missing_values(pages, feed, layout), "broken-pages"
    )
    nodes = broken_pages.select(
        "page_id", "site_host", "lost", F.posexplode("nodes").alias("pos", "node")
    )
    node_text = F.when(F.col("part") == "prices", amount_text("node.text")).otherwise(
        strip_text("node.text")
    )
    is_expected = F.array_contains("expected", node_text)
    price_change = (
        F.try_divide(to_number("node.text"), to_number(F.get("expected", 0))) - 1
    )
    is_plausible = is_expected | (
        (F.col("part") == "prices") & (F.abs(price_change) <= max_price_change)
    )

    def matches_on_page(condition: Column) -> Column:
        # Extraction uses only the first match for the title and price.
        return F.when(
            F.col("part").isin("titles", "prices"), F.min_by(condition, "pos")
        ).otherwise(F.bool_or(condition))

    selector_stats = (
        nodes.select("*", F.inline("lost"))
        .groupBy("site_host", "part", "node.selector", "page_id")
        .agg(
            matches_on_page(is_expected).alias("recovered"),
            matches_on_page(is_plausible).alias("plausible"),
        )
        .groupBy("site_host", "part", "selector")
        .agg(
            F.count("*").alias("n_selected"),
            *(
                F.count_if(flag).alias(f"n_{flag}")
                for flag in ("recovered", "plausible")
            ),
        )
        .withColumn("precision", F.col("n_recovered") / F.col("n_selected"))
    )
    keys = ["site_host", "part"]
    order_by = [(F.col("n_recovered") * F.col("precision")).desc(), "selector"]
    top_selectors = top_k_per_key(
        selector_stats.filter(F.col("n_recovered") > 0),
        keys,
        order_by,
        k,
        "selector_rank",
    )
    broken_counts = (
        broken_pages.select("site_host", F.inline("lost"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_broken"))
    )
    is_usable = (F.col("n_plausible") >= min_precision * F.col("n_selected")) & (
        F.col("n_recovered") >= min_recovered
    )
    suggestions = lookup_join(top_selectors, broken_counts, keys).withColumn(
        "is_usable", is_usable
    )
    return suggestions.select(
        *keys,
        "selector_rank",
        "selector",
        "n_broken",
        "n_selected",
        "n_recovered",
        "precision",
        "is_usable",
    )


def _find_missing_values(
    pages: DataFrame, feed: DataFrame, layout: DetailLayout
) -> DataFrame:
    """Find pages that are missing values recorded in an earlier run.

    Each row holds the page's text ``nodes`` and a ``lost`` array of each affected ``part`` and its ``expected`` texts.
    Incomplete pages are reduced to their visible text map-side, so no HTML is shuffled.
    """
    is_missing = {field: F.col(field) == "" for field in HEADLINE_FIELDS}
    is_missing |= {field: F.isnull(field) for field in layout.labels}
    # Keep the full label and value arrays, since the record includes only matched pairs.
    texts = with_stripped_features(
        with_page_texts(pages.withColumn("nodes", F.col("html")), layout)
    )
    texts = texts.withColumn("found", F.struct("labels", "values"))
    records = to_records(
        texts, layout.labels, keep=["page_id", "run_id", "found", "nodes"]
    )
    incomplete = records.filter(F.greatest(*is_missing.values())).withColumn(
        "nodes", texts_with_selectors("nodes")
    )
    incomplete = materialize(incomplete, "incomplete-pages")

    latest_values = (
        F.max_by(field, F.when(has_text(field), F.col("row_id"))).alias(field)
        for field in is_missing
    )
    lookup_keys = incomplete.select("link", "run_id").distinct()
    last_known = with_last_known_values(
        lookup_keys, feed.groupBy("link", "run_id").agg(*latest_values), "link"
    )
    joined = lookup_join(
        incomplete,
        last_known.select(
            *lookup_keys.columns, F.struct(*is_missing).alias("recorded")
        ),
        lookup_keys.columns,
    )

    def text_if_missing(field: str, text: Column) -> Column:
        return F.when(
            is_missing[field] & has_text(f"recorded.{field}"), strip_text(text)
        )

    labels = F.array(
        *(
            text_if_missing(field, F.lit(label))
            for field, label in layout.labels.items()
        )
    )
    values = F.array(
        *(text_if_missing(field, F.col(f"recorded.{field}")) for field in layout.labels)
    )
    expected = {
        "titles": F.array(text_if_missing("title", F.col("recorded.title"))),
        "prices": F.array(text_if_missing("price", F.col("recorded.price"))),
        "labels": F.array_except(labels, "found.labels"),
        "values": F.array_except(values, "found.values"),
    }
    parts = (
        F.struct(
            F.lit(part).alias("part"), F.array_compact(expected[part]).alias("expected")
        )
        for part in expected
    )
    missing_parts = F.filter(F.array(*parts), lambda part: F.size(part["expected"]) > 0)
    checked_pages = joined.select(
        "page_id",
        url_host("link").alias("site_host"),
        missing_parts.alias("lost"),
        "nodes",
    )
    return checked_pages.filter(F.size("lost") > 0)
