"""Schemas of the input tables, and a reader that applies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The sixteen fields of a registered sale, in source file order.
SALE_FIELDS = {
    "transaction_uid": "string",
    "price": "int",
    "date_of_transfer": "timestamp_ntz",
    "postcode": "string",
    "property_type": "string",
    "old_new": "string",
    "duration": "string",
    "paon": "string",
    "saon": "string",
    "street": "string",
    "locality": "string",
    "town_city": "string",
    "district": "string",
    "county": "string",
    "category_type": "string",
    "record_status": "string",
}

# The ten certificate fields required for record linkage.
CERTIFICATE_FIELDS = {
    "address1": "string",
    "address2": "string",
    "address3": "string",
    "address": "string",
    "postcode": "string",
    "property_type": "string",
    "inspection_date": "date",
    "lodgement_date": "date",
    "total_floor_area": "double",
    "number_habitable_rooms": "double",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


_REVIEW_SCHEMA = "review_id bigint, transaction_uid string, certificate_id bigint, reviewed_on date, same_dwelling boolean"

SCHEMAS = {
    "price_paid": to_ddl(SALE_FIELDS),
    "price_paid_updates": f"update_id bigint, published_at timestamp_ntz, {to_ddl(SALE_FIELDS)}",
    "price_paid_csv": "line_id bigint, line_text string",
    "certificates": f"certificate_id bigint, {to_ddl(CERTIFICATE_FIELDS)}, energy_rating string",
    "certificate_csv": "line_id bigint, file_name string, line_text string",
    "certificate_archive": (
        "archive_key string, address1 string, address2 string, address3 string, postcode string, "
        "property_type string, inspection_date date, lodged_at timestamp_ntz, floor_area double, habitable_rooms int"
    ),
    "address_dictionary": "entry_id bigint, postcode string, add1 string, street string",
    "address_corrections": (
        "correction_id bigint, from_rule int, postcode string, target_field string, find_pattern string, "
        "replacement string"
    ),
    "postcode_directory": (
        "postcode string, small_area string, district string, region_name string, easting int, northing int"
    ),
    "reviewed_pairs": _REVIEW_SCHEMA,
    "reviewed_searches": _REVIEW_SCHEMA,
    "match_rules": (
        "rule_id bigint, tier int, has_unit boolean, sale_is_flat boolean, certificate_is_flat boolean, "
        "sale_key array<string>, certificate_key array<string>, swap_from string, swap_to string, drop_chars string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
