"""Sensitivity analysis of the published output under different sale filters and quality bounds.

The certificate matched to a sale does not depend on which other sales are in scope. The cascade therefore runs once,
on the sales in scope for at least one setting, and the results are then aggregated per setting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.numeric import is_finite
from doorplate.operators import cascade, cleaning, pricing
from doorplate.operators.cascade import Edits
from doorplate.operators.cleaning import SALE_CONTENT_COLUMNS, SaleScope
from doorplate.operators.joins import semi_join_on_postcode, lookup
from doorplate.operators.pricing import NO_BOUNDS, QualityBounds
from doorplate.operators.quantiles import exact_quantiles
from doorplate.session import materialize_all, materialize_sized


class RunSettings(NamedTuple):
    scope: SaleScope = SaleScope()
    bounds: QualityBounds = QualityBounds()


SENSITIVITY_SETTINGS = {
    "default": RunSettings(),
    "with_additional": RunSettings(SaleScope(dropped_categories=())),
    "with_other": RunSettings(SaleScope(dropped_types=())),
    "later_cutoff": RunSettings(SaleScope(before=dt.date(2027, 1, 1))),
    "no_blank_postcode": RunSettings(SaleScope(needs_postcode=True)),
    "no_bounds": RunSettings(bounds=NO_BOUNDS),
}


def compare_settings(
    raw_sales: DataFrame,
    certificates: DataFrame,
    edits: Edits,
    settings: Mapping[str, RunSettings],
) -> DataFrame:
    """Return linkable, matched and published sale counts and the median published unit price, per setting and year."""
    in_scope_settings = _matching_names(
        {name: setting.scope.admits() for name, setting in settings.items()}
    )
    deduped = cleaning.merge_rare_copies(
        raw_sales, SALE_CONTENT_COLUMNS, "transaction_uid"
    ).withColumn("settings", in_scope_settings)
    sales = cleaning.conform_sales(deduped.filter(F.size("settings") > 0))
    fact_columns = ["dateoftransfer", "sale_year", "price", "settings"]
    sales = sales.select("transaction_uid", *cascade.SALE_ADDRESS, *fact_columns)
    sales, certificates = materialize_all(sales, certificates, sized=True)

    matches = cascade.match(sales, certificates, edits=edits, stored=True)
    choices = matches.choices(
        sales.select("transaction_uid", "postcode", *fact_columns), certificates
    )
    choices, sales = choices.filter(
        "certificate_id IS NOT NULL"
    ), semi_join_on_postcode(sales, certificates)
    passed_settings = _matching_names(
        {name: setting.bounds.passed() for name, setting in settings.items()}
    )
    ratios = pricing.with_ratios(choices)
    matched = materialize_sized(
        ratios.select(
            "sale_year", "settings", "priceper", passed_settings.alias("passed")
        )
    )

    group_keys = ["setting", "sale_year"]
    linkable, matched = (
        df.withColumn("setting", F.explode("settings")) for df in (sales, matched)
    )
    matched = matched.withColumn(
        "published", F.array_contains("passed", F.col("setting"))
    )
    counts = (
        linkable.select(*group_keys)
        .unionByName(matched.select(*group_keys, "published"), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.isnull("published")).alias("total"),
            F.count("published").alias("matched"),
            F.count_if("published").alias("published"),
        )
    )
    priced = matched.filter(F.col("published") & is_finite(F.col("priceper")))
    return lookup(
        counts,
        exact_quantiles(priced, group_keys, "priceper", {"median_priceper": 0.5}),
        group_keys,
    )


def _matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
