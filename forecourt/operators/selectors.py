"""Evaluate arbitrary XPath 1.0 selectors against possibly malformed HTML."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.pages import to_xml
from forecourt.functions.xml_text import class_scope, get_class_scopes, xml_selector
from forecourt.site import DetailLayout, IndexLayout, InvalidSelectorError

MARKUP_ERROR = "markup_error"


def validate_selectors(spark: SparkSession, selectors: Mapping[str, str]) -> None:
    """Evaluate each selector against an empty page so that invalid XPath fails before any page is read."""
    if not selectors or not all(selectors.values()):
        raise InvalidSelectorError(
            "at least one selector is needed, and none may be empty"
        )
    for name, xpath in selectors.items():
        try:
            spark.sql(
                "SELECT xpath(xml, ?) FROM VALUES ('<html/>') AS page(xml)",
                [xml_selector(xpath)],
            ).first()
        except (Py4JJavaError, PySparkException) as error:
            raise InvalidSelectorError(
                f"selector {name!r} does not select nodes: {xpath}"
            ) from error


def validate_layout(spark: SparkSession, layout: IndexLayout | DetailLayout) -> None:
    """Run ``validate_selectors`` on a layout if it defines custom XPaths."""
    if layout.xpaths:
        validate_selectors(spark, layout.selectors())


def with_matches(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Replace ``html`` with one array of matches per selector, in document order, and a ``markup_error`` column.

    Selectors should end in ``text()`` or an attribute; selecting an element yields null. The error is null
    unless a wildcard matches an element that exceeds the XML attribute limit.
    """
    validate_selectors(pages.sparkSession, selectors)
    xml_pages = pages.withColumn("html", to_xml("html", selectors.values()))
    return xml_pages.withColumns(
        {**_build_match_columns(selectors), MARKUP_ERROR: F.col("html.error")}
    ).drop("html")


def select_nodes(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Return one row per ``page_id``, ``selector`` and match, with the match's ``pos`` and ``match_text``.

    A page's markup error, if any, is reported as a match under the selector name ``markup_error``.
    """
    validate_selectors(pages.sparkSession, selectors)
    match_arrays = F.array(
        *_build_match_columns(selectors).values(),
        F.array_compact(F.array("html.error")),
    )
    matches_by_selector = F.map_from_arrays(
        F.lit([*selectors, MARKUP_ERROR]), match_arrays
    )
    return (
        pages.select("page_id", to_xml("html", selectors.values()).alias("html"))
        .select("page_id", F.explode(matches_by_selector).alias("selector", "texts"))
        .select("page_id", "selector", F.posexplode("texts").alias("pos", "match_text"))
    )


def _build_match_columns(selectors: Mapping[str, str]) -> dict[str, Column]:
    """Build a match column per selector. Spark reparses the XML for each one, so pass only the fragment in its scope."""
    xml_by_scope = {
        scope: F.col("html.xml")[index]
        for index, scope in enumerate(get_class_scopes(selectors.values()))
    }
    return {
        name: F.xpath(xml_by_scope[class_scope(xpath)], F.lit(xml_selector(xpath)))
        for name, xpath in selectors.items()
    }
