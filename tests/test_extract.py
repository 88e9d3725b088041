"""Test record extraction from HTML pages and the post-processing stages."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from forecourt.operators.cleaning import RecordStages, clean_fields
from forecourt.operators.extract import extract_listings, to_records, with_page_texts
from forecourt.operators.links import with_hrefs
from forecourt.operators.refetch import refetch_plan
from forecourt.operators.selectors import with_matches
from forecourt.quality.layouts import misaligned_features, suggest_replacement_selectors
from forecourt.queries.inputs import SITE, load_pages
from forecourt.queries.pages import selector_repair
from forecourt.site import DETAIL_LAYOUT, INDEX_LAYOUT, InvalidSelectorError
from forecourt.sources.tables import PAGE_SCHEMA
from tests.awkward_tables import detail_html, index_html
from tests.helpers import assert_same_rows, make_feed_df, make_df


def make_pages_df(spark, htmls):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [
            (index, 2, f"/car/{index:06}", None, html)
            for index, html in enumerate(htmls)
        ],
    )


def extract_records(spark, htmls):
    return extract_listings(make_pages_df(spark, htmls)).orderBy("link").collect()


def test_title_is_first_text_node_of_heading(spark):
    htmls = [
        detail_html(title, "", [])
        for title in (" A &amp; B ", "Alpha <b>GT</b> 2020", " <b>GT</b> 2020")
    ]
    htmls += [
        detail_html("Extra class", "", []).replace("TitleWrap", "TitleWrap wide"),
        None,
    ]
    assert [record.title for record in extract_records(spark, htmls)] == [
        "A & B",
        "Alpha",
        "",
        "",
        "",
    ]


def test_labels_pair_with_values_by_position(spark):
    cases = [
        (
            [("Used since", "2018"), ("Body Style", "SUV")],
            {"used_since": "2018", "body_style": "SUV"},
        ),
        ([("Seats", "5"), ("Make", "A")], {"make": "A"}),
        ([("make", "A")], {}),
        ([("Color", "red"), ("Color", "blue")], {"color": "blue"}),
        ([("Color", "red"), ("Color", "")], {"color": "red"}),
        ([("Make", "A"), ("", "B")], {"make": "A"}),
        ([("Make", ""), ("Model", "B")], {"make": "B"}),
        ([("Make", " "), ("Model", "B")], {"make": "", "model": "B"}),
        ([("Make", "A<br>X"), ("Model", "B")], {"make": "A", "model": "X"}),
    ]
    records = extract_records(
        spark, [detail_html("", "", features) for features, _ in cases]
    )
    actual = [
        {
            field: record[field]
            for field in DETAIL_LAYOUT.labels
            if record[field] is not None
        }
        for record in records
    ]
    assert actual == [expected for _, expected in cases]


def test_text_node_is_assigned_to_nearest_ancestor_item(spark):
    html = (
        '<div class="DescDataItem"><span class="DescDataSubTit">Make</span>'
        '<div class="DescDataItem"><span class="DescDataVal">inner</span></div>'
        '<span class="DescDataVal">own</span></div>'
    )
    misaligned_df = misaligned_features(with_page_texts(make_pages_df(spark, [html])))
    assert_same_rows(misaligned_df, [(0, "Make", "/car/000000", "inner", "own")])


def test_index_parser_matches_layout_xpath_results(spark):
    pagination_html = '<div class="pagination pagination-right">{}</div>'.format
    pages = make_pages_df(
        spark,
        [
            index_html(["/a", "", "/a"], "/page/2"),
            index_html(["/wrapped"], None).replace("<span>", "<span><b>"),
            pagination_html(
                '<li class="active">1</li><b>between</b><li><a name="x"></a><a href="/2"></a><a href="/3">'
            ),
            pagination_html(
                '<ul><li class="active">1</ul><ul><li><a href="/other-list"></ul>'
            ),
            pagination_html(
                '<li class="active"><ul><li class="active"><li><a href="/inner"></a></ul><li><a href="/outer">'
            ),
            '<li class="active"><li><a href="/no-pager">',
        ],
    )
    expected_df = with_matches(pages, INDEX_LAYOUT.selectors()).withColumn(
        "next_hrefs", F.get("next_hrefs", 0)
    )
    assert_same_rows(with_hrefs(pages), expected_df.drop("markup_error"))


def test_learned_selectors_recover_records_after_redesign(spark):
    cars = [
        {
            "title": f"Car {n}",
            "price": str(1000 + n),
            "make": f"Make {n % 3}",
            "city": f"City {n % 5}",
        }
        for n in range(30)
    ]

    def render_redesigned_page(car, price):
        return (
            f"<aside><p>Make 1</p><p>{car['title']}</p></aside>"
            f"<header class='ad'><h2>{car['title']}</h2><em class=\"today's\">{price:,} ZUL</em></header>"
            f"<dl class='facts'><dt>Make<dd>{car['make']}<dt>City<dd>{car['city']}</dl>"
        )

    prices = [int(car["price"]) - 50 * (n % 4 == 0) for n, car in enumerate(cars)]
    pages = make_pages_df(spark, map(render_redesigned_page, cars, prices))
    best_by_part = {
        row.part: row
        for row in suggest_replacement_selectors(pages, make_feed_df(spark, cars))
        .filter("selector_rank = 1")
        .collect()
    }
    assert (
        best_by_part["prices"].n_broken,
        best_by_part["prices"].n_selected,
        best_by_part["prices"].n_recovered,
    ) == (30, 30, 22)

    recovered_df = to_records(
        with_matches(pages, {part: row.selector for part, row in best_by_part.items()})
    )
    expected = [
        (car | {"price": str(price)}).values() for car, price in zip(cars, prices)
    ]
    assert_same_rows(recovered_df.select(*cars[0]), expected)


def test_selector_suggestions_are_unaffected_by_broken_run_in_feed(spark):
    titles = [f"Car {n}" for n in range(9)]
    pages = make_pages_df(
        spark, [f"<p>Car 0</p><header><h2>{title}</h2></header>" for title in titles]
    )
    baseline_rows = [
        {"link": f"/car/{n:06}", "title": title} for n, title in enumerate(titles)
    ]
    later_rows = [
        row | {"run_id": run, "title": title}
        for row in baseline_rows
        for run, title in enumerate(("", "", "Sold"), 1)
    ]
    for feed in (baseline_rows, baseline_rows + later_rows):
        suggestions_df = suggest_replacement_selectors(
            pages, make_feed_df(spark, feed)
        ).select("selector", "n_recovered", "is_usable")
        assert_same_rows(
            suggestions_df,
            [("//header/h2/text()", 9, True), ("//body/p/text()", 1, False)],
        )


def test_learned_selectors_recover_titles_and_prices_from_stored_pages(
    spark, large_dir
):
    usable_selectors = selector_repair(spark, large_dir).filter("is_usable").collect()
    assert not any("head" in row.selector for row in usable_selectors)
    xpaths = {
        part: " | ".join(
            [path, *(row.selector for row in usable_selectors if row.part == part)]
        )
        for part, path in DETAIL_LAYOUT.selectors().items()
    }
    counts_before, counts_after = (
        extract_listings(load_pages(spark, large_dir), layout)
        .selectExpr(
            "count_if(title != '') AS titles", "count_if(price != '') AS prices"
        )
        .first()
        for layout in (DETAIL_LAYOUT, replace(DETAIL_LAYOUT, xpaths=xpaths))
    )
    for part in ("titles", "prices"):
        assert (
            counts_after[part] - counts_before[part]
            >= sum(row.n_selected for row in usable_selectors if row.part == part)
            > 0
        )


def test_refetch_plan_rejects_custom_listing_xpath(spark):
    site = replace(
        SITE, index=replace(INDEX_LAYOUT, xpaths={"listing_hrefs": "//a/@href"})
    )
    with pytest.raises(InvalidSelectorError, match="listing_class"):
        refetch_plan(make_pages_df(spark, []), make_feed_df(spark, []), site)


def test_working_layout_yields_no_selector_suggestions(spark):
    pages = make_pages_df(spark, [detail_html("Car", "900 ZUL", [("Make", "A")])])
    assert suggest_replacement_selectors(
        pages, make_feed_df(spark, [{"title": "Car", "price": "1000", "make": "A"}])
    ).isEmpty()


def test_layout_supports_partial_label_mapping(spark):
    layout = replace(DETAIL_LAYOUT, title_class="head", labels={"city": "Ort"})
    pages = make_pages_df(
        spark, [detail_html("Car", "5", [("Make", "A"), ("Ort", "X")], layout)]
    )
    assert_same_rows(
        extract_listings(pages, layout).select("title", "make", "city"),
        [("Car", None, "X")],
    )


@pytest.mark.parametrize(
    ("leave", "expected"),
    [(("title",), (" T ", "A", "Alpha")), (("model",), ("T", "A", "Alpha "))],
)
def test_clean_fields_handles_array_and_string_columns(spark, leave, expected):
    raw_df = make_df(
        spark,
        "title string, make array<string>, model string",
        [(" T ", [" A ", "B"], "Alpha ")],
    )
    assert_same_rows(clean_fields(raw_df, leave), [expected])


def test_stages_run_in_priority_then_registration_order(spark):
    def make_append_stage(suffix):
        return lambda df: df.withColumn("title", F.concat("title", F.lit(suffix)))

    df = make_df(spark, "title string", [("",)])
    stages = RecordStages()
    assert stages(df) is df
    stages.register(900, make_append_stage("c")).register(
        -1, make_append_stage("a")
    ).register(900, make_append_stage("d")).register(5, make_append_stage("b"))
    assert_same_rows(stages(df), [("abcd",)])
