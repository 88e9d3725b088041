"""Generators for small edge-case tables. All values, including malformed ones, are synthetic.

Values are drawn from small pools so that ties, duplicates and boundary values are common. Each table is
skewed, with one hot key holding a third of its rows.
"""

import csv
import io
from datetime import datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from forecourt.functions.pages import DETAIL_CLASSES
from forecourt.records import CSV_HEADERS, FIELDS, HEADLINE_FIELDS, LABELLED_FIELDS
from forecourt.site import DETAIL_LAYOUT, DetailLayout
from forecourt.sources.tables import SCHEMAS, table_path
from tests.helpers import make_arrow_table

BASE_URL = "https://motors.example"
RUNS = (-2, 1, 2, 5, 6, 7, 9, 10, 12, 13, 2**40)
PAGE_RUNS = (2, 14, 2**41)
OTHER_LAYOUT = DetailLayout(
    'ad\'s "head"',
    "box",
    "x",
    "größe",
    "x",
    "v",
    {"make": "Brand", "model": "Brand", "city": "Où"},
)

VALUES = {
    "title": [
        "",
        " ",
        "A B",
        "A B C",
        "A B C 2015",
        "A Bx",
        "Ö 1",
        'x, "y"\r\nz\\',
        "#1\r",
        "\ufeffسيارة 🚗",
        "A B " * 900,
    ],
    "price": [
        "100",
        "95",
        "90",
        "81",
        "80",
        "111",
        "112",
        "1,000 ZUL",
        "\u2003050000\x1c",
        "49999",
        "1",
        "9",
        "10",
    ]
    * 2
    + [
        "",
        " ",
        "0",
        "-5",
        "1.5",
        "١٢",
        "ZUL 5",
        "5\xa0ZUL",
        ",",
        "7\n",
        "9223372036854775808",
    ],
    "make": ["A"] * 12 + ["A B", "Ö", "ö ", "a", "", None, "-"],
    "model": ["B"] * 10 + ["B C", "C", "1", "", None],
    "fuel": ["gas"] * 4 + ["GAS", "natural=gas", "", None],
    "transmission": ["automatic", "automatic", "manual", None],
    "color": ["red"] * 8 + ["gas", "", None],
    "car_class": [None, None, "Top", ""],
    "km": [
        "0",
        "2,000 Km",
        "2001",
        "4,001",
        "20000",
        "20,001",
        "40000",
        "99,999",
        "100,001",
        "120001",
        "n/a",
        "",
        None,
    ],
    "used_since": ["2015"] * 6
    + [
        "2016",
        "2014",
        "2017",
        "1950",
        "2031",
        "18",
        "2147483647",
        "2147483648",
        "20/21",
        None,
    ],
    "body_style": ["Van", "Van", "SUV", " ", "", None],
    "city": ["X"] * 8 + ["Y's", "\U0001f697", "Ｘ", "", None],
}


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: str) -> str:
    rng = Random(seed)
    detail_pages = [
        _random_detail_page(rng, page_id) for page_id in _random_ids(rng, 300)
    ]
    tables = {
        "listing_feed": _random_feed_rows(rng),
        "detail_pages": detail_pages,
        "pages": detail_pages,
        "index_pages": [
            _random_index_page(rng, page_id) for page_id in _random_ids(rng, 150)
        ],
        "start_urls": [(BASE_URL + _random_index_href(rng),) for _ in range(9)]
        + [("https://elsewhere.example/page",), ("",)],
        "link_requests": [
            request
            for n in _random_ids(rng, 200)
            for request in [_random_request(rng, n)] * rng.choice((1, 1, 2))
        ],
        "seen_urls": [(_random_url(rng), _random_timestamp(rng)) for _ in range(25)],
        "feed_files": [
            (file_id, "../same name.csv", _random_csv_export(rng))
            for file_id in _random_ids(rng, 24)
        ],
        "raw_records": [
            _random_raw_record(rng, record_id) for record_id in _random_ids(rng, 100)
        ],
        "crawl_runs": [
            (
                run_id,
                datetime(2024, 3, 9),
                _random_timestamp(rng),
                rng.choice(("finished", None)),
            )
            for run_id in (1, 2, 3)
        ],
        "site_profiles": [
            _make_profile_row("motors.example", DETAIL_LAYOUT),
            _make_profile_row("m.motors.example", OTHER_LAYOUT),
            _make_profile_row("UPPER.example", DETAIL_LAYOUT),
        ],
        "dashboard_filters": [
            _random_filter(rng, filter_id) for filter_id in _random_ids(rng, 80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, tables)


def detail_html(
    title: str,
    price: str,
    features: list[tuple[str, str]],
    layout: DetailLayout = DETAIL_LAYOUT,
) -> str:
    """Build a listing detail page from HTML fragments."""
    title_cls, box_cls, price_cls, item_cls, label_cls, value_cls = (
        escape(getattr(layout, name)) for name in DETAIL_CLASSES
    )
    items = "".join(
        f'<div class="{item_cls}"><span class="{label_cls}">{name}</span><br><span class="{value_cls}">{text}</span></div>'
        for name, text in features
    )
    heading = f'<div class="{title_cls}"><h1>{title}</h1></div>'
    return f'{heading}<div class="{box_cls}"><p><span class="{price_cls}">{price}</span></div>{items}'


def index_html(hrefs: list[str], next_href: str | None) -> str:
    links = "".join(
        f'<div class="newCarListUnit_header"><span><a href="{escape(href)}">car</a></span></div>'
        for href in hrefs
    )
    next_item = (
        "<li>end"
        if next_href is None
        else f'<li><a href="{escape(next_href)}">next</a>'
    )
    pager = f'<ul><li class="active"><a href="#">1</a>{next_item}<li><a href="/page/0">0</a></ul>'
    return f'{links}<div class="pagination pagination-right">{pager}</div>'


def _random_ids(rng: Random, count: int) -> list[int]:
    return sorted(rng.sample(range(-(2**21), 2**23), count - 1)) + [2**62 + 1]


def _random_timestamp(rng: Random) -> datetime | None:
    day_offset = timedelta(days=rng.choice((-15, -14, -1, 0, 9, 17, 31)))
    jitter = rng.choice(
        (
            timedelta(0),
            timedelta(0),
            timedelta.resolution,
            timedelta(hours=1),
            timedelta(minutes=150),
        )
    )
    return None if rng.random() < 0.1 else datetime(2024, 3, 1) + day_offset + jitter


def _random_fetch_time(rng: Random, page_id: int) -> datetime | None:
    """Generate a nullable fetch time that roughly follows ``page_id`` order and is at most ten days late."""
    day_offset = timedelta(
        days=5 * (min(page_id, 2**23) // 2**21 + rng.choice((0, 0, -1)))
    )
    return (
        None
        if rng.random() < 0.1
        else datetime(2024, 3, 10, 1)
        + day_offset
        + timedelta(minutes=30 * rng.randrange(4))
    )


def _random_href(rng: Random) -> str:
    suffix = rng.choice(
        ("", "", "", "", "/", "#top", "?a=1&b=2", "?b=2&a=1#x", "?&a=?&")
    )
    return "/featured" if rng.random() < 1 / 3 else f"/car/{rng.randrange(25)}{suffix}"


def _random_url(rng: Random) -> str:
    other_origins = (
        "https://m.motors.example",
        "HTTP://me@MOTORS.example:80",
        "https://notmotors.example",
        "https://",
        "",
    )
    return (
        rng.choice(other_origins) if rng.random() < 0.2 else BASE_URL
    ) + _random_href(rng)


def _random_record(rng: Random) -> dict:
    link = "/featured" if rng.random() < 1 / 3 else f"/car/{rng.randrange(450)}"
    return {field: rng.choice(values) for field, values in VALUES.items()} | {
        "link": BASE_URL + link
    }


def _random_feed_rows(rng: Random) -> list[dict]:
    rows = [
        {
            "row_id": n,
            "run_id": rng.choice(RUNS),
            "scraped_at": _random_timestamp(rng),
            **_random_record(rng),
        }
        for n in _random_ids(rng, 1800)
    ]
    for n, row in enumerate(rows[:6]):
        row.update(
            link=f"/huge/{n}",
            make="Huge",
            model="H",
            used_since="18",
            price=str(2**63 - 1 - 2**58 * n),
            km=str(2**63 - 1 >> n),
        )
    rows[6]["link"] = ""
    return rows


def _random_detail_page(rng: Random, page_id: int) -> dict:
    url = _random_url(rng)
    layout = OTHER_LAYOUT if "//m." in url else DETAIL_LAYOUT

    def render_text(text: str | None) -> str:
        return rng.choice(
            ["{}"] * 12
            + ["&nbsp;{}\n", "{}<br>x", "{}<!-- c -->y", "<b>{}</b>", "{}</i>z"]
        ).format(escape(text or ""))

    labels = [*layout.labels.values(), "make", "Km:", " ", "Seats"]
    features = [
        (render_text(rng.choice(labels)), render_text(rng.choice(VALUES["make"])))
        for _ in range(rng.randrange(9))
    ]
    body = detail_html(
        render_text(rng.choice(VALUES["title"])),
        render_text(rng.choice(VALUES["price"])),
        features,
        layout,
    )
    if rng.random() < 0.1:
        body = f'<div class="DescDataItem"><span class="DescDataSubTit">Fuel</span>{body}</div>'
    decoy = detail_html("decoy", "1", [("Make", "decoy")])
    menu = "<nav><ul><li><a href='/a?x=1&amp;y'>a</a><li><A HREF=/b>b</A></ul></nav><div class=ad> one<br>two\x08 </div>"
    html = rng.choice(
        [f"<script>{decoy}</script>{menu}<!--{decoy}-->{body}"] * 12
        + [None, "", body.removesuffix("</span></div>")]
    )
    return {
        "page_id": page_id,
        "run_id": rng.choice(PAGE_RUNS),
        "url": url,
        "fetched_at": _random_fetch_time(rng, page_id),
        "html": html,
    }


def _random_index_href(rng: Random) -> str:
    return rng.choice(("/list?page={}&sort=new", "/list?sort=new&page={}#top")).format(
        rng.randrange(22)
    )


def _random_index_page(rng: Random, page_id: int) -> tuple:
    edge_case_next_href = rng.choice(
        (
            None,
            "#",
            "/Page/2",
            ".elsewhere.example/page",
            "https://elsewhere.example/page",
            "@/page",
        )
    )
    hrefs = [_random_href(rng) for _ in range(4)] + rng.sample(
        ["", BASE_URL + "/car/1", "/list?page=1&sort=new"], 1
    )
    html = (
        None
        if rng.random() < 0.03
        else index_html(
            hrefs,
            edge_case_next_href if rng.random() < 0.1 else _random_index_href(rng),
        )
    )
    return (
        page_id,
        rng.choice(PAGE_RUNS),
        BASE_URL + _random_index_href(rng),
        _random_fetch_time(rng, page_id),
        html,
    )


def _random_request(rng: Random, request_id: int) -> tuple:
    return (
        request_id,
        rng.choice(RUNS[:3]),
        _random_url(rng),
        None,
        rng.choice(("index", "detail")),
        _random_timestamp(rng),
    )


def _random_csv_export(rng: Random) -> str | None:
    columns = rng.sample([*FIELDS, "make", "other"], rng.randrange(10, 16))
    header = [CSV_HEADERS.get(column, "link") for column in columns]
    buffer = io.StringIO(newline="")
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(("\n", "\r\n")),
        quoting=rng.choice((0, 0, csv.QUOTE_ALL)),
    )
    buffer.write(rng.choice(("", "\ufeff", "\n")))
    writer.writerow(header)
    for _ in range(rng.randrange(15)):
        record = _random_record(rng)
        cells = [record.get(column, "extra") for column in columns]
        writer.writerow(
            rng.choice(
                [cells] * 8 + [header, cells[1:], [*cells, ""], [""] * len(cells), []]
            )
        )
    buffer.write(
        rng.choice(("", "", 'cut,"off\nhere', ",".join(['17" rims'] * len(columns))))
    )
    return rng.choice([buffer.getvalue()] * 10 + [None, "", "\ufeff"])


def _random_raw_record(rng: Random, record_id: int) -> dict:
    def as_list(text: str | None) -> list | None:
        return rng.choice(
            (
                [text],
                [f"\x1f{text}\u3000", "more"],
                [f"\u200b{text} "],
                [None, text],
                ["\xa0"],
                [],
                None,
            )
        )

    record = _random_record(rng)
    return {"record_id": record_id} | {
        name: text if name in HEADLINE_FIELDS else as_list(text)
        for name, text in record.items()
    }


def _make_profile_row(host: str, layout: DetailLayout) -> tuple:
    return (
        host,
        *(getattr(layout, name) for name in DETAIL_CLASSES),
        *map(layout.labels.get, LABELLED_FIELDS),
    )


def _random_filter(rng: Random, filter_id: int) -> tuple:
    def randomly_nullify(value):
        return value if rng.random() < 0.25 else None

    choices = [
        rng.choices(VALUES[field], k=rng.randrange(4))
        for field in ("make", "city", "fuel", "body_style")
    ]
    prices = rng.choices((-1, 0, 1, 90, 100, 128, 50_000, 2**63 - 1), k=2)
    return filter_id, *map(
        randomly_nullify, (*choices, *prices, 2015, rng.choice((2014, 2016)), 20_000)
    )
