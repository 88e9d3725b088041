"""Entity resolution for cars that are relisted under new links.

Two listings match if they have the same ``BLOCKING_KEYS``, their mileages are close, and the lower price is at
least 90% of the higher. Matching pairs are never enumerated, as thousands of cars may all match each other.
Instead, mileage and price are bucketed into a grid fine enough that all listings in a cell match, and coarse
enough that matches only span adjacent cells. The problem then reduces to connected components over cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import has_text
from forecourt.operators.components import connected_components
from forecourt.operators.joins import salted_lookup_join
from forecourt.sources.scratch import materialize

_CATEGORICAL_KEYS = ("make", "model", "color", "city")
BLOCKING_KEYS = [*_CATEGORICAL_KEYS, "year_num"]

_CELL_KEYS = [*BLOCKING_KEYS, "km_band", "price_band"]
# (mileage, price) band offsets to four of a cell's neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def find_relisted_cars(listings: DataFrame, max_km: int = 2000) -> DataFrame:
    """Cluster listings by car and return each ``link`` with its cluster's smallest link (``car_link``) and size."""
    has_numeric_fields = (
        F.col("year_num").isNotNull()
        & F.col("km_num").isNotNull()
        & (F.col("price_num") > 0)
    )
    is_matchable = has_text(*_CATEGORICAL_KEYS) & has_numeric_fields
    bands = {
        "km_band": F.expr(f"km_num div {max_km + 1}"),
        "price_band": F.when(is_matchable, _price_band(F.col("price_num"))),
    }
    bucketed = materialize(
        listings.withColumns(bands).select(
            "link", "row_id", "km_num", "price_num", *_CELL_KEYS
        ),
        "placed-cars",
    )
    matchable = bucketed.filter(F.col("price_band").isNotNull())

    cells = materialize(_build_grid_cells(matchable), "car-cells")
    components = connected_components(_build_edges(cells, max_km))
    labelled = cells.join(components, "node", "left").withColumn(
        "car", F.coalesce("component", "node")
    )
    clusters = labelled.groupBy("car").agg(
        F.min("link").alias("car_link"), F.sum("n").alias("n_links")
    )
    cell_clusters = salted_lookup_join(
        labelled.select(*_CELL_KEYS, "car"), clusters, ["car"]
    )
    unmatchable = bucketed.filter(F.col("price_band").isNull()).select(
        "link", "link", F.lit(1).cast("bigint")
    )
    return (
        salted_lookup_join(matchable, cell_clusters, _CELL_KEYS)
        .select("link", "car_link", "n_links")
        .union(unmatchable)
    )


def _price_band(price: Column) -> Column:
    """Return the price's band index. A band ends at the last price matching its start, so bands two apart never match."""
    band_starts = [1]
    while (next_start := band_starts[-1] * 10 // 9 + 1) < 2**63:
        band_starts.append(next_start)
    # Only the few band starts with the same bit length as the price need to be compared.
    bit_length_offsets = [
        sum(start.bit_length() < n_bits for start in band_starts)
        for n_bits in range(65)
    ]
    starts_array, offsets = (
        F.expr(f"array({', '.join(map(str, values))})")
        for values in (band_starts, bit_length_offsets)
    )
    n_bits = F.length(F.bin(price))
    candidate_starts = F.slice(
        starts_array, offsets[n_bits] + 1, offsets[n_bits + 1] - offsets[n_bits]
    )
    return offsets[n_bits] + F.size(
        F.filter(candidate_starts, lambda start: start <= price)
    )


def _build_grid_cells(listings: DataFrame) -> DataFrame:
    """Build one ``node`` per cell. ``offers`` holds the price range for each of the cell's few distinct mileages."""
    offers = listings.groupBy(*_CELL_KEYS, "km_num").agg(
        F.min("price_num").alias("low"),
        F.max("price_num").alias("high"),
        F.min("row_id").alias("node"),
        F.min("link").alias("link"),
        F.count("*").alias("n"),
    )
    return offers.groupBy(*_CELL_KEYS).agg(
        F.collect_list(F.struct("km_num", "low", "high")).alias("offers"),
        F.min("node").alias("node"),
        F.min("link").alias("link"),
        F.sum("n").alias("n"),
    )


def _build_edges(cells: DataFrame, max_km: int) -> DataFrame:
    offsets = F.array(
        *(
            F.struct(F.lit(km).alias("km_step"), F.lit(price).alias("price_step"))
            for km, price in _NEIGHBOUR_OFFSETS
        )
    )
    shifted_cells = cells.select("*", F.inline(offsets)).select(
        *BLOCKING_KEYS,
        (F.col("km_band") + F.col("km_step")).alias("km_band"),
        (F.col("price_band") + F.col("price_step")).alias("price_band"),
        "km_step",
        F.col("node").alias("node_a"),
        F.col("offers").alias("cheaper_offers"),
    )
    has_match = _has_matching_offer(
        F.col("cheaper_offers"), F.col("offers"), F.col("km_step"), max_km
    )
    return (
        shifted_cells.join(cells, _CELL_KEYS)
        .filter(has_match)
        .select(
            F.xxhash64(*BLOCKING_KEYS).alias("group"),
            "node_a",
            F.col("node").alias("node_b"),
            (F.col("km_band") - F.col("km_step")).alias("position_a"),
            F.col("km_band").alias("position_b"),
        )
    )


def _has_matching_offer(
    cheaper_offers: Column, neighbour_offers: Column, km_step: Column, max_km: int
) -> Column:
    """Check whether any offer in a cell matches one in its neighbour, using one sweep-line pass towards the neighbour.

    The neighbour's offers are shifted ``max_km`` closer, so each offer in the cheaper cell sorts after exactly
    those within its mileage tolerance and only needs to be compared with the running minimum price.
    """

    def build_events(
        offers: Column, shift: int, is_cheaper: bool, price_field: str
    ) -> Column:
        return F.transform(
            offers,
            lambda offer: F.struct(
                (offer["km_num"] * km_step - shift).alias("at"),
                F.lit(is_cheaper).alias("is_cheaper"),
                offer[price_field].alias("price"),
            ),
        )

    def update_state(state: Column, event: Column) -> Column:
        min_price = state["lowest"]
        is_within_tolerance = min_price - event["price"] <= F.call_function(
            "div", min_price, F.lit(10)
        )
        return F.struct(
            F.least(min_price, F.when(~event["is_cheaper"], event["price"])).alias(
                "lowest"
            ),
            (state["found"] | (event["is_cheaper"] & is_within_tolerance)).alias(
                "found"
            ),
        )

    initial_state = F.struct(
        F.lit(None).cast("bigint").alias("lowest"), F.lit(False).alias("found")
    )
    events = F.sort_array(
        F.concat(
            build_events(neighbour_offers, max_km, False, "low"),
            build_events(cheaper_offers, 0, True, "high"),
        )
    )
    return F.aggregate(events, initial_state, update_state)["found"]
