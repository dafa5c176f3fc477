"""CSV readers for the manually maintained spelling dictionary and corrections. Edits apply in line order."""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators.ordering import with_sequential_id
from doorplate.session import create_small_dataframe
from doorplate.sources.exports import CSV_OPTIONS
from doorplate.sources.tables import SCHEMAS


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header ``postcode,add1,street``: each entry's scope, pattern and replacement."""
    return _read_in_order(
        spark, path, "postcode string, add1 string, street string", "entry_id"
    )


def read_corrections_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header ``from_rule,postcode,target_field,find_pattern,replacement``."""
    schema = "from_rule int, postcode string, target_field string, find_pattern string, replacement string"
    return _read_in_order(spark, path, schema, "correction_id").fillna("")


def load_standard_corrections(spark: SparkSession) -> DataFrame:
    """Load the corrections bundled with the standard rule set, which target real addresses in England and Wales."""
    lines = (
        resources.files("doorplate.rules")
        .joinpath("corrections.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    _, *records = csv.reader(line for line in lines if not line.startswith("#"))
    rows = [
        (row_id, int(from_rule), *fields)
        for row_id, (from_rule, *fields) in enumerate(records, start=1)
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["address_corrections"])


def _read_in_order(
    spark: SparkSession, path: str, schema: str, id_column: str
) -> DataFrame:
    df = spark.read.csv(
        path, schema, comment="#", enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    with_position_df = df.selectExpr(
        "*",
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    return with_sequential_id(with_position_df, ["place"], id_column).select(
        id_column, *df.columns
    )
