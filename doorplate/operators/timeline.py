"""An as-of join between sales and per-address timelines, with no fan-out: each sale joins to at most one row.

A timeline entry is valid for sale dates from ``first_day`` to ``last_day``, in days since the Unix epoch; a null bound
is open-ended. The join key is ``place``, a hash shared by a sale and all the addresses that it may link to. The entries
for a place are collected into one row, a *page*. Long timelines are split into one page per period, so even at a
heavily skewed address a sale checks only a few hundred period numbers and scans one short page.

A window over the union of sales and pages would avoid the join, but would put all sales of a skewed address into one
task. The join is structured so that adaptive query execution can split them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.blocks import lookup_in_block
from doorplate.operators.joins import lookup

# Key columns for a place. Including ``block`` avoids a shuffle for rows that are pre-partitioned by postcode.
PLACE = ("place",)
PLACE_IN_BLOCK = ("place", "block")

LONG_TIMELINE_THRESHOLD = 128
PERIOD_DAYS = 64

# Epoch days for 1990 and 2050. Dates outside this range are clamped to the first or last period.
_FIRST_DAY, _LAST_DAY = 7305, 29220
_UNSPLIT_PERIOD_SQL = "-1L"

_SALE_DAY_SQL = "unix_date(dateoftransfer)"


def _period_sql(day: str) -> str:
    return f"least(greatest({day}, {_FIRST_DAY}), {_LAST_DAY}) DIV {PERIOD_DAYS}"


def paginate_entries(
    entries: DataFrame,
    entry_count_sql: str = "count(*) OVER (PARTITION BY place)",
    place_columns: Sequence[str] = PLACE,
) -> DataFrame:
    """Return one row per ``place`` and ``period``, with the ``entries`` whose validity overlaps that period.

    ``entry_count_sql`` estimates the number of entries for a place, and must give the same value for all of them.
    """
    covered_periods = f"sequence({_period_sql('entry.first_day')}, {_period_sql(f'coalesce(entry.last_day, {_LAST_DAY})')})"
    return (
        entries.selectExpr(
            *place_columns,
            f"{entry_count_sql} AS size",
            f"struct(* EXCEPT ({', '.join(place_columns)})) AS entry",
        )
        .selectExpr(
            "*",
            f"explode(if(size > {LONG_TIMELINE_THRESHOLD}, {covered_periods}, array({_UNSPLIT_PERIOD_SQL}))) AS period",
        )
        .groupBy(*place_columns, "period")
        .agg(F.collect_list("entry").alias("entries"))
    )


def as_of_join(sales: DataFrame, pages: DataFrame, match_condition: str) -> DataFrame:
    """Return one row per sale that matches any entry, replacing ``place`` with ``met``, the array of matching entries.

    An entry matches if it is valid on the sale date and satisfies ``match_condition``, a SQL predicate over the sale's
    columns and the struct ``entry``. That predicate also resolves hash collisions on ``place``.
    """
    in_period = (
        f"period = {_UNSPLIT_PERIOD_SQL} OR period = {_period_sql(_SALE_DAY_SQL)}"
    )
    if "block" in pages.columns:
        joined = lookup_in_block(sales, pages, PLACE, in_period)
    else:
        joined = lookup(sales, pages, PLACE, "inner", in_period)
    valid_on_sale_date = f"NOT coalesce({_SALE_DAY_SQL} < entry.first_day OR {_SALE_DAY_SQL} > entry.last_day, false)"
    matching_entries = (
        f"filter(entries, entry -> {valid_on_sale_date} AND {match_condition})"
    )
    # Drop unmatched sales with ``explode``; a filter would be pushed into the join and scan each page twice.
    return joined.selectExpr(
        *sales.drop("place").columns,
        f"explode(filter(array({matching_entries}), m -> size(m) > 0)) AS met",
    )


def nearest_from_sql(day: str, window: str) -> str:
    """Return SQL for the midpoint between this row's ``day`` and the previous row's in ``window``, rounded up."""
    return f"ceil(({day} + lag({day}) OVER ({window})) / 2)"


def nearest_until_sql(day: str, window: str) -> str:
    """Return SQL for the midpoint between this row's ``day`` and the next row's in ``window``, rounded down."""
    return f"floor(({day} + lead({day}) OVER ({window})) / 2)"
