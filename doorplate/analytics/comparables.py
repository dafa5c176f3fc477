"""Value each sale using the exact median unit price of nearby sales in the preceding year.

This avoids a self-join of the sales. Sales with the same location and day are deduplicated into one request. Requests
are partitioned by spatial tile and time period, and tiles with many points are salted (the ``lot`` column). Each
partition's candidate sales are sorted by price and split into slices of bounded size. The first pass counts each
request's comparables per slice to locate the median ranks; the second pass reads the prices at those ranks. A skewed
tile gets more salt values and slices, which spreads its work across more tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.analytics.kernels import search_price_slice
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import sort_into_range_partitions
from doorplate.session import materialize, materialize_sized

PRICE_SLICE_ROWS = 100_000
TILE_SIZE_IN_RADII = 8
PERIOD_SIZE_IN_WINDOWS = 8
POINTS_PER_SALT = 128

_AREA_KEYS = ["tile_x", "tile_y", "period"]
_TILE_KEYS = [*_AREA_KEYS, "lot"]
_REQUEST_KEYS = ["easting", "northing", "day"]


def value_by_comparables(
    priced_sales: DataFrame,
    postcode_directory: DataFrame,
    radius: int = 250,
    days: int = 365,
    slice_rows: int = PRICE_SLICE_ROWS,
) -> DataFrame:
    """Count and price each geocoded sale's ``comparables``: sales within ``radius`` metres, 1 to ``days`` days earlier."""
    coordinates = postcode_directory.selectExpr(
        "postcode", "bigint(easting) AS easting", "bigint(northing) AS northing"
    ).dropna()
    geocoded_sales = materialize(
        lookup(
            priced_sales.filter("priceper IS NOT NULL"),
            coordinates,
            ["postcode"],
            "inner",
        ).selectExpr(
            "transaction_uid",
            "easting",
            "northing",
            "unix_date(dateoftransfer) AS day",
            "priceper",
            "tfarea",
        )
    )

    def explode_to_tiles(offset_ranges: list[tuple[int, int]]) -> DataFrame:
        df = geocoded_sales.select(*_REQUEST_KEYS, "priceper")
        widths = (
            radius * TILE_SIZE_IN_RADII,
            radius * TILE_SIZE_IN_RADII,
            days * PERIOD_SIZE_IN_WINDOWS,
        )
        for name, axis, width, offsets in zip(
            _AREA_KEYS, _REQUEST_KEYS, widths, offset_ranges
        ):
            first, last = (
                F.floor((F.col(axis) + offset) / width) for offset in offsets
            )
            df = df.withColumn(name, F.explode(F.sequence(first, last)))
        return df

    requests = explode_to_tiles([(0, 0)] * 3).drop("priceper").distinct()
    salt_counts = F.ceil(
        F.count_distinct("easting", "northing") / POINTS_PER_SALT
    ).alias("lots")
    salt_counts = materialize_sized(requests.groupBy(*_AREA_KEYS).agg(salt_counts))
    salt = F.pmod(F.xxhash64("easting", "northing"), "lots")
    requests = (
        lookup(requests, salt_counts, _AREA_KEYS, "inner")
        .withColumn("lot", salt)
        .drop("lots")
    )
    candidates = lookup(
        explode_to_tiles([(-radius, radius), (-radius, radius), (1, days)]),
        salt_counts,
        _AREA_KEYS,
        "inner",
    )
    candidates = candidates.withColumn(
        "lot", F.expr("explode(sequence(0L, lots - 1))")
    ).drop("lots")
    sorted_sales = sort_into_range_partitions(
        candidates, [*_TILE_KEYS, "priceper", "day"]
    )

    # Re-alias the columns on every call, since the two sides of a cogroup cannot share column references.
    def get_price_slices() -> DataFrame:
        columns = (
            f"{name} AS {name}" for name in [*_TILE_KEYS, *_REQUEST_KEYS, "priceper"]
        )
        return sorted_sales.selectExpr(*columns, f"_position DIV {slice_rows} AS slice")

    def search_slices(requests: DataFrame) -> DataFrame:
        output_schema = requests.selectExpr(
            "*", "bigint(NULL) AS found", "double(NULL) AS picked"
        ).schema
        by_slice = requests.groupBy(*_TILE_KEYS, "slice").cogroup(
            get_price_slices().groupBy(*_TILE_KEYS, "slice")
        )
        return by_slice.applyInArrow(
            lambda batch, sales: search_price_slice(batch, sales, radius, days),
            output_schema,
        )

    slice_requests = lookup(
        requests,
        get_price_slices().select(*_TILE_KEYS, "slice").distinct(),
        _TILE_KEYS,
        "inner",
    )
    slice_counts = search_slices(
        slice_requests.selectExpr("*", "-1L AS low_rank", "-1L AS high_rank")
    ).filter("found > 0")

    request_window = Window.partitionBy(*_REQUEST_KEYS).orderBy("slice")
    total = F.sum("found").over(
        request_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median_requests = (
        slice_counts.withColumns(
            {
                "comparables": total,
                "cheaper": F.sum("found").over(request_window) - F.col("found"),
            }
        )
        .withColumn("low_rank", F.expr("(comparables - 1) DIV 2 - cheaper"))
        .withColumn("high_rank", F.expr("comparables DIV 2 - cheaper"))
        .filter("low_rank < found AND high_rank >= 0")
        .drop("found", "picked", "cheaper")
    )
    medians = (
        search_slices(median_requests)
        .groupBy(*_REQUEST_KEYS, "comparables")
        .agg((F.sum("picked") / 2).alias("median_priceper"))
    )
    return lookup(geocoded_sales, medians, _REQUEST_KEYS).selectExpr(
        "transaction_uid",
        "zeroifnull(comparables) AS comparables",
        "median_priceper",
        "median_priceper * tfarea AS estimated_price",
    )
