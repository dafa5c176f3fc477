"""Parser for the raw sales file: a headerless CSV with sixteen fields in a fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.session import with_optimizer_barrier
from doorplate.sources.deliveries import split_csv, with_typed_values
from doorplate.sources.tables import SALE_FIELDS


def parse_sales(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into a typed row.

    Malformed lines are kept, with nulls and their first error in ``problem``.
    """
    split_df = lines_df.filter("line_text <> ''").select(
        "line_id", split_csv("line_text", len(SALE_FIELDS)).alias("fields")
    )
    raw_values = {
        name: f"fields.f{position}" for position, name in enumerate(SALE_FIELDS)
    }
    parsed_df = with_typed_values(split_df, raw_values, SALE_FIELDS).selectExpr(
        "line_id",
        *SALE_FIELDS,
        """CASE WHEN fields.misfit IS NOT NULL THEN 'field_count'
                WHEN array_contains(unreadable, 'price') THEN 'price'
                WHEN array_contains(unreadable, 'date_of_transfer') THEN 'date' END AS problem""",
    )
    return with_optimizer_barrier(parsed_df)
