"""Test data builders and result comparison helpers."""

import datetime as dt
import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from doorplate.operators.cleaning import conform_sales, standardise_certificates
from doorplate.sources.store import Store
from doorplate.sources.tables import SCHEMAS

BASE_DATE = dt.date(2020, 6, 15)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def date_at_offset(offset):
    return None if offset is None else BASE_DATE + dt.timedelta(days=offset)


def midnight_at_offset(offset):
    return dt.datetime.combine(date_at_offset(offset), dt.time())


def make_sale(uid, **fields):
    """A raw sale of the made-up house 12 HIGH STREET, unless ``fields`` say otherwise."""
    return {
        "transaction_uid": uid,
        "price": 200_000,
        "date_of_transfer": midnight_at_offset(0),
        "postcode": "ZZ1 1AA",
        "property_type": "D",
        "old_new": "N",
        "duration": "F",
        "paon": "12",
        "saon": None,
        "street": "HIGH STREET",
        "locality": None,
        "town_city": "NEWTOWN",
        "district": "NORTH",
        "county": "MIDSHIRE",
        "category_type": "A",
        "record_status": "A",
    } | fields


def certificate(certificate_id, *lines, **fields):
    """Build a raw certificate record from address lines. The defaults match ``make_sale`` in the first tier."""
    lines = lines or ("12, High Street",)
    return {
        "certificate_id": certificate_id,
        **dict(zip(("address1", "address2", "address3"), (*lines, None, None))),
        "address": ", ".join(filter(None, lines)),
        "postcode": "ZZ1 1AA",
        "property_type": "House",
        "inspection_date": date_at_offset(-100),
        "lodgement_date": date_at_offset(-99),
        "total_floor_area": 80.0,
        "number_habitable_rooms": 4.0,
    } | fields


def update(update_id, uid, status, month=7, **fields):
    return make_sale(
        uid,
        update_id=update_id,
        published_at=dt.datetime(2026, month, 28),
        record_status=status,
        **fields,
    )


def make_correction(
    correction_id, target_field, pattern, replacement, from_rule=120, postcode="ZZ1 1AA"
):
    columns = (
        "correction_id",
        "from_rule",
        "postcode",
        "target_field",
        "find_pattern",
        "replacement",
    )
    return dict(
        zip(
            columns,
            (correction_id, from_rule, postcode, target_field, pattern, replacement),
        )
    )


def make_arrow_table(table_name, records):
    columns = (
        column.replace("`", "").split() for column in SCHEMAS[table_name].split(", ")
    )
    return pa.Table.from_pylist(
        list(records),
        pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in columns),
    )


def make_df(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_sales_df(spark, records):
    return conform_sales(make_df(spark, "price_paid", records))


def make_certificates_df(spark, records):
    return standardise_certificates(
        make_df(spark, "certificates", records).drop("energy_rating")
    )


def write_tables(data_dir, **tables):
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def interrupt_before_upsert(target_table):
    """Return a context manager that interrupts a job just before it upserts into ``target_table``."""
    original_upsert = Store.upsert

    def interrupt_or_upsert(store, table_name, *args):
        if table_name == target_table:
            raise InterruptedError
        original_upsert(store, table_name, *args)

    return mock.patch.object(Store, "upsert", interrupt_or_upsert)


def get_plan_nodes(df):
    """Return (name, details) for each node in a DataFrame's physical plan, from the scans up."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return re.findall(
        r"^\(\d+\) (\w+)(.*?)\n\n", explain_output.getvalue(), re.MULTILINE | re.DOTALL
    )


def get_scanned_buckets(df):
    """Return the bucket IDs of a DataFrame's input files, with None for unbucketed files."""
    return {
        match and int(match[1])
        for match in (re.search(r"_bucket=(\d+)", file) for file in df.inputFiles())
    }


def record_bucket_reads(buckets_by_table):
    """Return a context manager that records the buckets scanned by store lookups in ``buckets_by_table``."""
    original_read_matching = Store.read_matching

    def read_and_record(store, table_name, keys_df):
        matched_df = original_read_matching(
            store, table_name, keys_df.sparkSession.createDataFrame(keys_df.toArrow())
        )
        buckets_by_table.setdefault(table_name, set()).update(
            get_scanned_buckets(matched_df)
        )
        return matched_df

    return mock.patch.object(Store, "read_matching", read_and_record)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples. The sort order ignores small floating-point errors."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values), key=_row_sort_key)


def _row_sort_key(row):
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(result, key=_row_sort_key) if isinstance(result, list) else rows(result)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
