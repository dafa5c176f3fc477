"""Writers and readers for CSV exports. Part files are written in parallel, each with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from doorplate.sources.certificate_files import SUFFIX
from doorplate.sources.files import FileSystemClient
from doorplate.sources.tables import CERTIFICATE_FIELDS, to_ddl

# Escape quotes by doubling them and preserve whitespace, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

COMBINED_SCHEMA = (
    "id bigint, add1 string, add2 string, add3 string, add string, postcode string, propertytype string, "
    "inspectiondate date, lodgementdate date, tfarea double, numberrooms double"
)

# The published columns, in order, with their display headers.
PUBLISHED_HEADERS = {
    "dateoftransfer": "Date of Transfer",
    "postcode": "Postcode",
    "county": "County",
    "district": "District",
    "price": "Price",
    "tfarea": "tfarea",
    "priceper": "priceper",
    "propertytype": "Property Type",
    "categorytype": "PPD Category Type",
}


def write_extracts(rows: DataFrame, files: DataFrame, folder: str) -> None:
    """Write a ten-column extract of each readable file, partitioned by ``suffix``.

    Files with no data rows produce a header-only extract.
    """
    rows.select("suffix", *CERTIFICATE_FIELDS).write.partitionBy("suffix").csv(
        folder, **CSV_OPTIONS
    )
    empty_files_df = files.filter("status = 'read' AND data_lines = 0").selectExpr(
        SUFFIX
    )
    header = ",".join(CERTIFICATE_FIELDS) + "\n"
    for index, (suffix,) in enumerate(empty_files_df.collect()):
        FileSystemClient(rows.sparkSession).create_text(
            f"{folder}/suffix={suffix}/header-{index}.csv", header
        )


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.csv(
        folder, f"{to_ddl(CERTIFICATE_FIELDS)}, suffix string", **CSV_OPTIONS
    )


def write_combined(certificates: DataFrame, folder: str) -> None:
    certificates.write.csv(folder, **CSV_OPTIONS)


def read_combined(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.csv(folder, COMBINED_SCHEMA, mode="FAILFAST", **CSV_OPTIONS)


def write_prices(prices: DataFrame, folder: str) -> None:
    """Export prices sorted by postcode, writing nulls as NA.

    Sorting by the other columns as well lets a skewed postcode span several partitions.
    """
    sorted_df = prices.select(*PUBLISHED_HEADERS).orderBy(
        "postcode", *PUBLISHED_HEADERS
    )
    sorted_df.toDF(*PUBLISHED_HEADERS.values()).write.csv(
        folder, nullValue="NA", emptyValue="", **CSV_OPTIONS
    )
