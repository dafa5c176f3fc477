"""Tests for the models. Predictions are evaluated on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from doorplate.models import housing
from doorplate.operators import cascade
from doorplate.plans import prices
from doorplate.plans.preparation import load_cleaned_tables
from doorplate.session import materialize, materialize_all
from doorplate.sources.tables import read_table
from tests.support import certificate, rows, make_sale


@pytest.fixture(scope="module")
def reviewed(spark, sample_dir):
    return *materialize_all(*load_cleaned_tables(spark, sample_dir)), read_table(
        spark, sample_dir, "reviewed_pairs"
    )


@pytest.fixture(scope="module")
def priced(spark, sample_dir):
    return materialize(prices.priced_sales(spark, sample_dir))


def make_street_records(num_streets, postcode):
    """Build a sale and a certificate at number 12 of each synthetic street, with some deliberate misspellings."""
    rng = random.Random(num_streets)
    first_id = 10_000 * num_streets
    sales = [
        make_sale(f"{num_streets} quarry", street="QUARRY ROAD", postcode=postcode)
    ]
    certificates = [certificate(first_id, "12 Quarny Road", postcode=postcode)]
    for record_id in range(first_id + 1, first_id + num_streets):
        words = [
            "".join(rng.choices("ABCDEFGHIKLMNOPRSTUW", k=rng.randint(3, 9)))
            for _ in range(1 + record_id % 4)
        ]
        noisy_street = " ".join(
            rng.choice([word, word, word, f"X{word[1:]}", word[1:], ""])
            for word in words
        )
        sale_overrides = {"paon": f"{words[0]} HOUSE, 12"} if record_id % 5 == 0 else {}
        sales.append(
            make_sale(
                str(record_id),
                street=f"{' '.join(words)} LANE",
                postcode=postcode,
                **sale_overrides,
            )
        )
        address = (
            f"{words[0]} House" if record_id % 10 == 0 else f"12 {noisy_street} Lane"
        )
        certificates.append(certificate(record_id, address, postcode=postcode))
    return sales, certificates


def test_unit_price_model_beats_baseline_without_test_label_leakage(priced):
    predictions = (
        housing.predict_unit_prices(priced).toPandas().sort_values("transaction_uid")
    )
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    mean_abs_log_error = np.abs(np.log(test.predicted_priceper / test.priceper)).mean()
    assert (
        mean_abs_log_error
        <= 0.5 * np.abs(np.log(train.priceper.median() / test.priceper)).mean()
    )

    perturbed_df = priced.withColumn(
        "priceper", F.expr("if(month(dateoftransfer) % 3 = 0, 3, 1) * priceper")
    )
    perturbed_predictions = (
        housing.predict_unit_prices(perturbed_df)
        .toPandas()
        .sort_values("transaction_uid")
    )
    assert (
        perturbed_predictions.predicted_priceper.tolist()
        == predictions.predicted_priceper.tolist()
    )


def test_segments_have_exact_features_and_low_within_cluster_variance(priced):
    features = ["relative_price", "median_area", "flat_share"]
    result = (
        housing.segment_postcodes(priced).toPandas().set_index("postcode").sort_index()
    )
    sales = priced.where("priceper > 0").toPandas()
    sales["relative"] = sales.priceper / sales.groupby("sale_year").priceper.transform(
        "median"
    )
    sales["flat"] = sales.propertytype == "F"
    by_postcode = sales[sales.postcode != ""].groupby("postcode")
    expected = by_postcode.agg(
        {"relative": "median", "tfarea": "median", "flat": "mean"}
    )
    np.testing.assert_allclose(result[features], expected)

    z_scores = (result[features] - result[features].mean()) / result[features].std()
    inertia = (
        ((z_scores - z_scores.groupby(result.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(result.segment) == set(range(6))
        and inertia <= 0.45 * (z_scores**2).to_numpy().sum()
    )
