"""Unit price statistics by location, time and energy rating. Every function takes the priced sales as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.analytics.link_reports import add_overall_rows
from doorplate.functions.numeric import pearson
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import with_running_totals
from doorplate.operators.quantiles import exact_quantiles
from doorplate.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DASHBOARD_QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_areas(priced_sales: DataFrame) -> DataFrame:
    """Compute yearly means and exact quartiles at district, county and country level."""
    fact_columns = ["sale_year", "price", "tfarea", "priceper"]
    sales = priced_sales.filter("priceper IS NOT NULL").select(
        "county", "district", *fact_columns
    )
    group_keys = ["area_level", "county", "district", "sale_year"]
    by_level = materialize(sales).selectExpr(
        """stack(3, 'district', county, district, 'county', county, NULL, 'country', NULL, NULL)
           AS (area_level, county, district)""",
        *fact_columns,
    )
    means = by_level.groupBy(*group_keys).agg(
        F.count("*").alias("sale_count"),
        F.avg("priceper").alias("mean_priceper"),
        F.try_divide(F.sum("price"), F.sum("tfarea")).alias("weighted_priceper"),
    )
    return lookup(
        means,
        exact_quantiles(by_level, group_keys, "priceper", QUARTILES),
        group_keys,
        "inner",
    )


def rank_small_areas(
    priced_sales: DataFrame, postcode_directory: DataFrame
) -> DataFrame:
    """Rank small areas per year by exact median unit price, descending. Sales with no area form one unranked group."""
    group_keys = ["sale_year", "small_area"]
    sales_with_area = lookup(
        priced_sales.filter("priceper IS NOT NULL"),
        postcode_directory.select("postcode", "small_area"),
        ["postcode"],
    )
    sales = materialize(sales_with_area.select(*group_keys, "postcode", "priceper"))
    counts = sales.groupBy(*group_keys).agg(
        F.count("*").alias("sale_count"),
        F.count_distinct("postcode").alias("postcode_count"),
    )
    areas = materialize(
        lookup(
            counts,
            exact_quantiles(sales, group_keys, "priceper", {"median_priceper": 0.5}),
            group_keys,
        )
    )

    rank_keys = ["sale_year", "median_priceper"]
    tie_counts = (
        areas.filter("small_area IS NOT NULL")
        .groupBy(*rank_keys)
        .agg(F.count("*").alias("areas"))
    )
    ranks = with_running_totals(
        tie_counts, ["sale_year"], F.desc("median_priceper"), ["areas"]
    )
    return areas.join(ranks, rank_keys, "left").selectExpr(
        *areas.columns,
        "if(small_area IS NULL, NULL, areas_to_date - areas + 1) AS price_rank",
    )


def compute_monthly_series(priced_sales: DataFrame) -> DataFrame:
    """Compute monthly and trailing 12-month medians per county, for every month from its first sale to its last."""
    group_keys = ["county", "month"]
    month_expr = "year(dateoftransfer) * 12 + month(dateoftransfer) - 1 AS month"
    sales = materialize(
        priced_sales.filter("priceper IS NOT NULL").selectExpr(
            "county", month_expr, "priceper"
        )
    )
    counts = sales.groupBy(*group_keys).agg(F.count("*").alias("sale_count"))
    month_ranges = counts.groupBy("county").agg(
        F.sequence(F.min("month"), F.max("month")).alias("months")
    )

    monthly_sales = sales.withColumn("trailing", F.lit(False))
    trailing_sales = sales.selectExpr(
        "county", "explode(sequence(month, month + 11))", "priceper", "true"
    )
    medians = (
        exact_quantiles(
            monthly_sales.union(trailing_sales),
            [*group_keys, "trailing"],
            "priceper",
            {"median": 0.5},
        )
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(~F.col("trailing"), F.col("median"))).alias("median_priceper"),
            F.max(F.when(F.col("trailing"), F.col("median"))).alias("trailing_median"),
        )
    )
    prior_year_median = F.lag("trailing_median", 12).over(
        Window.partitionBy("county").orderBy("month")
    )
    return (
        month_ranges.select("county", F.explode("months").alias("month"))
        .join(counts, group_keys, "left")
        .join(medians, group_keys, "left")
        .select(
            "county",
            F.expr("make_date(month DIV 12, month % 12 + 1, 1) AS month_start"),
            F.zeroifnull("sale_count").alias("sale_count"),
            "median_priceper",
            "trailing_median",
            F.try_divide("trailing_median", prior_year_median).alias("annual_ratio"),
        )
    )


def compute_rating_premium(
    priced_sales: DataFrame, raw_certificates: DataFrame
) -> DataFrame:
    """Compute the geometric mean of unit prices relative to their district, year and type, per property type and rating."""
    segment_keys = ["county", "district", "sale_year", "propertytype"]
    ratings = raw_certificates.filter(F.col("energy_rating").isin(*"ABCDEFG")).select(
        "certificate_id", "energy_rating"
    )
    rating_totals = (
        lookup(
            priced_sales.filter("priceper > 0"), ratings.distinct(), ["certificate_id"]
        )
        .groupBy(
            *segment_keys, F.coalesce("energy_rating", F.lit("unknown")).alias("rating")
        )
        .agg(F.count("*").alias("sales"), F.sum(F.log("priceper")).alias("logs"))
    )
    segment_window = Window.partitionBy(
        *segment_keys
    )  # At most eight rows per partition, one per rating.
    return (
        rating_totals.withColumns(
            {
                f"cell_{name}": F.sum(name).over(segment_window)
                for name in ("sales", "logs")
            }
        )
        .filter("cell_sales > 1")
        .groupBy("propertytype", "rating")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.expr(
                "exp(sum(logs - sales * cell_logs / cell_sales) / sum(sales)) AS premium"
            ),
        )
    )


def compute_lead_lag(
    priced_sales: DataFrame, max_lag: int = 8, min_quarters: int = 8
) -> DataFrame:
    """Cross-correlate district and national annual growth by quarterly lag. A positive lag means the district trails."""
    quarter_expr = "year(dateoftransfer) * 4 + quarter(dateoftransfer) AS quarter"
    prior_year_window = (
        Window.partitionBy("district").orderBy("quarter").rangeBetween(-4, -4)
    )
    growth = materialize(
        priced_sales.filter("priceper > 0")
        .selectExpr(
            "explode(array(district, NULL)) AS district", quarter_expr, "priceper"
        )
        .groupBy("district", "quarter")
        .agg(F.avg(F.log("priceper")).alias("level"))
        .select(
            "district",
            "quarter",
            (F.col("level") - F.max("level").over(prior_year_window)).alias("growth"),
        )
        .filter("growth IS NOT NULL")
    )
    lagged_national_growth = (
        growth.filter("district IS NULL")
        .selectExpr(
            "quarter",
            "growth AS national",
            f"explode(sequence({-max_lag}, {max_lag})) AS lag_quarters",
        )
        .withColumn("quarter", F.col("quarter") + F.col("lag_quarters"))
    )
    return (
        growth.filter("district IS NOT NULL")
        .join(
            F.broadcast(lagged_national_growth), "quarter"
        )  # Small: one row per quarter and lag.
        .groupBy("district", "lag_quarters")
        .agg(
            F.count("*").alias("quarters"),
            pearson("growth", "national", min_quarters).alias("r"),
        )
    )


def compute_approx_quantiles(
    priced_sales: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles per year and property type using mergeable sketches, with a rank error of about 1 / accuracy."""
    estimates = F.percentile_approx(
        "priceper", list(DASHBOARD_QUANTILES.values()), accuracy
    )
    return (
        add_overall_rows(priced_sales.filter("priceper IS NOT NULL"))
        .groupBy("sale_year", "propertytype")
        .agg(
            F.count("*").alias("sale_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(DASHBOARD_QUANTILES)
            ),
        )
    )
