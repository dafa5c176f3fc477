"""Unit prices for sales linked to a certificate, and the data quality filter applied to them."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.numeric import ratio

PRICED_COLUMNS = [
    "transaction_uid",
    "certificate_id",
    "dateoftransfer",
    "sale_year",
    "postcode",
    "county",
    "district",
    "propertytype",
    "oldnew",
    "duration",
    "categorytype",
    "price",
    "tfarea",
    "numberrooms",
    "priceper",
    "floorper",
]


@dataclass(frozen=True)
class QualityBounds:
    """Valid ranges for a property, in rooms, square metres and pounds. Bounds are inclusive and nulls pass."""

    max_rooms: float = 20
    min_area: float = 10
    max_area: float = 1000
    max_priceper: float = 60000
    min_floorper: float = 5
    max_floorper: float = 250

    def violations(self) -> dict[str, Column]:
        return {
            "rooms_high": F.col("numberrooms") > self.max_rooms,
            "area_low": F.col("tfarea") < self.min_area,
            "area_high": F.col("tfarea") > self.max_area,
            "priceper_high": F.col("priceper") > self.max_priceper,
            "floorper_low": F.col("floorper") < self.min_floorper,
            "floorper_high": F.col("floorper") > self.max_floorper,
        }

    def passed(self) -> Column:
        return ~reduce(operator.or_, self.violations().values()).eqNullSafe(True)


NO_BOUNDS = QualityBounds(math.inf, -math.inf, math.inf, math.inf, -math.inf, math.inf)


def with_ratios(choices: DataFrame) -> DataFrame:
    """Add ``priceper``, the price per square metre, and ``floorper``, the area per room."""
    sale_price = F.col("price")
    area = F.col("tfarea")
    rooms = F.col("numberrooms")
    return choices.withColumns(
        {"priceper": ratio(sale_price, area), "floorper": ratio(area, rooms)}
    )


def compute_sale_metrics(choices: DataFrame) -> DataFrame:
    """Return the sales linked to a certificate, with their ratios, before any quality filter."""
    return with_ratios(choices.filter("certificate_id IS NOT NULL")).select(
        *PRICED_COLUMNS
    )


def price(choices: DataFrame, bounds: QualityBounds = QualityBounds()) -> DataFrame:
    """Return the metrics of the linked sales that satisfy all quality bounds."""
    return compute_sale_metrics(choices).filter(bounds.passed())


def find_rejected_sales(
    choices: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Return the linked sales that violate a quality bound, with all violations comma-separated in ``reasons``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in bounds.violations().items()
        ),
    )
    return (
        compute_sale_metrics(choices)
        .filter(~bounds.passed())
        .withColumn("reasons", reasons)
    )
