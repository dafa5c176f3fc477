"""Deduplicate, filter and standardise raw sales and certificates.

Deduplication uses aggregation rather than a window, so partial aggregation reduces even a heavily duplicated record
to one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from doorplate.functions.text import replace_with_spaces, trim_chars
from doorplate.operators.joins import lookup, split_by_bloom_filter
from doorplate.sources.tables import CERTIFICATE_FIELDS, SALE_FIELDS

BRACKETS = "[](){}"

# Raw records with equal values in these columns are duplicates.
SALE_CONTENT_COLUMNS = [name for name in SALE_FIELDS if name != "transaction_uid"]
CERTIFICATE_CONTENT_COLUMNS = list(CERTIFICATE_FIELDS)

SALE_TEXT_COLUMNS = (
    "postcode",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
)

# Maps each raw certificate column to its cleaned name.
CERTIFICATE_COLUMN_RENAMES = {
    "address1": "add1",
    "address2": "add2",
    "address3": "add3",
    "address": "add",
    "postcode": "postcode",
    "property_type": "propertytype",
    "inspection_date": "inspectiondate",
    "lodgement_date": "lodgementdate",
    "total_floor_area": "tfarea",
    "number_habitable_rooms": "numberrooms",
}
ADDRESS_LINES = ("add1", "add2", "add3", "add")

Deduplicator = Callable[[DataFrame, list[str], str], DataFrame]


@dataclass(frozen=True)
class SaleScope:
    """Filter criteria for sales. By default, "other" properties and additional, non-market sales are excluded.

    Sales without a postcode are kept by default, and are then linked within one nationwide block.
    """

    dropped_types: tuple[str, ...] = ("O",)
    dropped_categories: tuple[str, ...] = ("B",)
    before: dt.date = dt.date(2026, 4, 1)
    needs_postcode: bool = False

    def tests(self) -> dict[str, Column]:
        """Return the named predicates that a raw sale must satisfy. A null in a checked column fails."""
        property_type = F.col("property_type")
        category = F.col("category_type")
        transfer_date = F.col("date_of_transfer")
        return {
            "type": property_type.isNotNull()
            & ~property_type.isin(list(self.dropped_types)),
            "category": category.isNotNull()
            & ~category.isin(list(self.dropped_categories)),
            "date": transfer_date.isNotNull()
            & (transfer_date < F.lit(self.before.isoformat()).cast("timestamp_ntz")),
            "postcode": (
                (F.col("postcode") != "").eqNullSafe(True)
                if self.needs_postcode
                else F.lit(True)
            ),
        }

    def admits(self) -> Column:
        return reduce(operator.and_, self.tests().values())

    def apply(self, raw_sales: DataFrame) -> DataFrame:
        return raw_sales.filter(self.admits())


def merge_copies(records: DataFrame, content: list[str], id_column: str) -> DataFrame:
    """Deduplicate on the ``content`` columns, keeping the smallest id. Comparison is null-safe.

    Spark uses a sort-based aggregate for the minimum of strings or structs. In that case a content hash is the leading
    grouping key, so one number decides nearly every comparison. The content follows as a single struct, which is
    copied as a unit and only compared field by field for duplicates.
    """
    min_id = F.min(id_column).alias(id_column)
    if isinstance(records.schema[id_column].dataType, NumericType):
        return records.groupBy(*content).agg(min_id).select(id_column, *content)
    grouped_by_hash = records.groupBy(
        F.xxhash64(*content), F.struct(*content).alias("content")
    )
    return grouped_by_hash.agg(min_id).select(id_column, "content.*")


def merge_rare_copies(
    records: DataFrame, content: list[str], id_column: str
) -> DataFrame:
    """Deduplicate like ``merge_copies``, for a table with few duplicates that is cheap to scan three times.

    Only each record's hash is shuffled at first. Records whose hash may repeat are then deduplicated, and the rest
    bypass the shuffle.
    """
    hashed_records = records.select(
        id_column, *content, F.xxhash64(*content).alias("_content")
    )
    possible_duplicates, unique_records = split_by_bloom_filter(
        hashed_records,
        hashed_records.groupBy("_content").count().filter("count > 1"),
        "_content",
    )
    # Grouping normalises -0.0 to 0.0. Adding zero does the same for the rows that bypass it.
    normalised_floats = {
        name: (F.col(name) + 0).cast(dtype)
        for name, dtype in unique_records.dtypes
        if dtype in ("float", "double")
    }
    return merge_copies(possible_duplicates, content, id_column).unionByName(
        unique_records.withColumns(normalised_floats).drop("_content")
    )


def find_duplicates(
    records: DataFrame, content: list[str], id_column: str
) -> DataFrame:
    """Return all records whose content occurs more than once, with the group's ``first_id`` and number of ``copies``."""
    groups = records.groupBy(*content).agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("copies")
    )
    return lookup(records, groups.filter("copies > 1"), content, "inner")


def conform_sales(raw_sales: DataFrame) -> DataFrame:
    """Rename the sale columns, fill null text with empty strings and add ``sale_year``. Extra columns come first."""
    column_exprs = {
        name: f"coalesce({name}, '')" if name in SALE_TEXT_COLUMNS else name
        for name in SALE_CONTENT_COLUMNS
    }
    column_exprs["saon"] = replace_with_spaces(column_exprs["saon"], BRACKETS)
    column_exprs["date_of_transfer"] = "CAST(date_of_transfer AS date)"
    return raw_sales.selectExpr(
        *(name for name in raw_sales.columns if name not in column_exprs),
        *(f"{expr} AS {name.replace('_', '')}" for name, expr in column_exprs.items()),
        "year(date_of_transfer) AS sale_year",
    )


def clean_sales(
    raw_sales: DataFrame,
    scope: SaleScope = SaleScope(),
    merge: Deduplicator = merge_copies,
) -> DataFrame:
    """Filter sales to the scope, then deduplicate and conform them."""
    return conform_sales(
        merge(scope.apply(raw_sales), SALE_CONTENT_COLUMNS, "transaction_uid")
    )


def conform_certificates(raw_certificates: DataFrame) -> DataFrame:
    """Rename the certificate columns and upper-case the addresses. Extra columns come first."""
    return raw_certificates.selectExpr(
        *(
            name
            for name in raw_certificates.columns
            if name not in CERTIFICATE_COLUMN_RENAMES
        ),
        *(
            (
                f"upper({raw_name}) AS {name}"
                if name in ADDRESS_LINES
                else f"{raw_name} AS {name}"
            )
            for raw_name, name in CERTIFICATE_COLUMN_RENAMES.items()
        ),
    )


def scrub_certificates(certificates: DataFrame) -> DataFrame:
    """Fill null text with empty strings, trim the addresses, then replace brackets with spaces. NaN becomes null."""
    column_exprs = {
        name: replace_with_spaces(trim_chars(f"coalesce({name}, '')"), BRACKETS)
        for name in ADDRESS_LINES
    }
    column_exprs |= {
        name: replace_with_spaces(f"coalesce({name}, '')", BRACKETS)
        for name in ("postcode", "propertytype")
    }
    column_exprs |= {name: f"nanvl({name}, NULL)" for name in ("tfarea", "numberrooms")}
    return certificates.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in certificates.columns)
    )


def standardise_certificates(raw_certificates: DataFrame) -> DataFrame:
    """Apply row-level cleaning without deduplicating."""
    return scrub_certificates(conform_certificates(raw_certificates))


def clean_certificates(
    raw_certificates: DataFrame, merge: Deduplicator = merge_copies
) -> DataFrame:
    """Deduplicate, then standardise certificates. Because of this order, rows that differ only in case are all kept."""
    return standardise_certificates(
        merge(raw_certificates, CERTIFICATE_CONTENT_COLUMNS, "certificate_id")
    )
