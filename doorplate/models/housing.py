"""Housing models for unit price prediction, room count prediction and market segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.addresses import CERTIFICATE_IS_FLAT, SALE_IS_FLAT
from doorplate.models.linear import fit_linear
from doorplate.operators.joins import lookup
from doorplate.operators.pricing import QualityBounds
from doorplate.operators.quantiles import exact_quantiles
from doorplate.session import run_concurrently, materialize, materialize_sized

HOME_FEATURES = [
    "ln(tfarea)",
    "coalesce(numberrooms, 0)",
    "numberrooms IS NULL",
    *(f"propertytype <=> '{property_type}'" for property_type in "DSF"),
    "oldnew <=> 'Y'",
    "duration <=> 'L'",
]
ROOM_FEATURES = [
    "tfarea",
    "sqrt(tfarea)",
    "ln(tfarea)",
    CERTIFICATE_IS_FLAT,
    f"if({CERTIFICATE_IS_FLAT}, sqrt(tfarea), 0)",
    "propertytype = 'Bungalow'",
]

# Shrinkage pseudo-count: each group effect is estimated as if it had this many extra sales with zero residual.
PRIOR_SALES = 3


def _split_by_month(date_col: str) -> Column:
    """Assign the last month of each quarter to the test split and the other months to the train split."""
    return F.when(F.month(date_col).isin(3, 6, 9, 12), "test").otherwise("train")


def predict_unit_prices(priced_sales: DataFrame) -> DataFrame:
    """Predict each sale's unit price with an additive log-price model fitted on the train split only.

    Each term is fitted to the residuals of the previous ones, in this order: quarter, district, property features,
    district-year and postcode. Location and time effects are shrunken group means, so they support any cardinality,
    and groups unseen in training contribute zero.
    """
    sales = materialize(
        priced_sales.filter("priceper > 0")
        .drop("certificate_id", "categorytype", "price", "floorper")
        .withColumns(
            {
                "split": _split_by_month("dateoftransfer"),
                "quarter": F.trunc("dateoftransfer", "quarter"),
            }
        )
    )
    mean_log_price, min_price, max_price = (
        sales.filter("split = 'train'")
        .selectExpr("avg(ln(priceper))", "min(priceper)", "max(priceper)")
        .first()
    )
    sales = sales.withColumn("fitted", F.lit(round(mean_log_price or 0.0, 6)))
    sales = _add_group_effect(sales, ["quarter"])
    sales = _add_group_effect(sales, ["county", "district"])
    home_effect = fit_linear(
        sales.filter("split = 'train'"),
        [*HOME_FEATURES, "fitted"],
        "ln(priceper) - fitted",
    )
    sales = sales.withColumn("fitted", F.col("fitted") + home_effect)
    sales = _add_group_effect(sales, ["county", "district", "sale_year"])
    sales = _add_group_effect(sales, ["postcode", "district"])
    predicted = F.least(F.greatest(F.exp("fitted"), F.lit(min_price)), F.lit(max_price))
    return sales.select(
        "transaction_uid", "split", "priceper", predicted.alias("predicted_priceper")
    )


def _add_group_effect(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    effect = F.round(
        F.sum(F.log("priceper") - F.col("fitted")) / (F.count("*") + PRIOR_SALES), 6
    )
    effects = materialize_sized(
        sales.filter("split = 'train'").groupBy(*group_cols).agg(effect.alias("effect"))
    )
    return (
        lookup(sales, effects, group_cols)
        .withColumn("fitted", F.col("fitted") + F.zeroifnull("effect"))
        .drop("effect")
    )


def predict_rooms(
    certificates: DataFrame, bounds: QualityBounds = QualityBounds()
) -> DataFrame:
    """Predict room counts from floor area and property type for certificates whose area is within ``bounds``."""
    has_valid_rooms = F.col("numberrooms").between(1, bounds.max_rooms)
    split = F.when(has_valid_rooms, _split_by_month("lodgementdate")).otherwise(
        "missing"
    )
    homes = certificates.filter(
        F.col("tfarea").between(bounds.min_area, bounds.max_area)
    )
    homes = materialize(
        homes.select(
            "certificate_id",
            split.alias("split"),
            "numberrooms",
            "tfarea",
            "propertytype",
        )
    )
    predicted = fit_linear(
        homes.filter("split = 'train'"), ROOM_FEATURES, "numberrooms"
    )
    clamped = F.least(
        F.greatest(F.round(predicted), F.lit(1.0)), F.lit(float(bounds.max_rooms))
    )
    return homes.select(
        "certificate_id", "split", "numberrooms", clamped.alias("predicted_rooms")
    )


def build_postcode_profiles(priced_sales: DataFrame) -> DataFrame:
    """Compute each postcode's median unit price relative to the yearly median, median floor area and share of flats."""
    columns = [
        "postcode",
        "sale_year",
        "priceper",
        "tfarea",
        f"int({SALE_IS_FLAT}) AS flat",
    ]
    sales = materialize(priced_sales.filter("priceper > 0").selectExpr(*columns))
    yearly_medians = materialize(
        exact_quantiles(sales, ["sale_year"], "priceper", {"typical": 0.5})
    )
    sales = sales.filter("postcode <> ''").join(
        F.broadcast(yearly_medians), "sale_year"
    )
    sales = sales.withColumn("relative", F.col("priceper") / F.col("typical"))
    return (
        exact_quantiles(sales, ["postcode"], "relative", {"relative_price": 0.5})
        .join(
            exact_quantiles(sales, ["postcode"], "tfarea", {"median_area": 0.5}),
            "postcode",
        )
        .join(
            sales.groupBy("postcode").agg(F.avg("flat").alias("flat_share")), "postcode"
        )
    )


def segment_postcodes(
    priced_sales: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Cluster the standardised postcode profiles with k-means, keeping the lowest-cost of several seeded runs."""
    profiles = materialize(build_postcode_profiles(priced_sales))
    if profiles.limit(2).count() < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=profiles.columns[1:], outputCol="raw"
    ).transform(profiles)
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed, tol=1e-2).fit, scaled)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(priced_sales.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(
        *profiles.columns, F.col("prediction").alias("segment")
    )
