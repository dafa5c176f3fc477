import math
import random

import pytest
from pyspark.sql import functions as F

from doorplate.operators import first_tier, pricing
from doorplate.operators.choice import choose_from_links
from doorplate.operators.pricing import QualityBounds
from doorplate.operators.timeline import LONG_TIMELINE_THRESHOLD
from tests.support import (
    certificate,
    make_certificates_df,
    date_at_offset,
    midnight_at_offset,
    rows,
    make_sale,
    make_sales_df,
)

# Candidates as (inspection day, lodgement day, rooms, area), days relative to the sale; then expected index and outcome.
CASES = [
    ([(-5, -4, 3, None)], 0, "single"),
    ([(None, None, None, None)], 0, "single"),
    ([(-900, -899, 3, 60), (1, 2, 3, 70)], 0, "inspection"),
    ([(-5, -4, 3, 60), (0, 1, 3, 70)], 1, "inspection"),
    ([(10, 11, 3, 60), (30, 31, 3, 70)], 0, "inspection"),
    ([(-5, -4, 3, 0), (30, None, 3, 70)], 1, "inspection"),
    ([(-5, -4, 3, 0), (-9, -8, 3, None), (None, -8, 3, 60)], None, "unusable"),
    ([(-5, None, 3, 60), (-5, -4, 3, 70)], None, "no_lodgement"),
    ([(-5, -4, 3, 60), (-5, 1, 3, 70)], 1, "lodgement"),
    ([(-5, -4, 4, 60), (-5, -4, 3, 70)], 0, "rooms"),
    ([(-5, -4, 4, 60), (-5, 4, None, 70)], 1, "area"),
    ([(-5, 4, 3, 60), (-5, -4, 3, 70)], 1, "order"),
    ([(-5, -4, 3, 70), (-5, -4, 3, 60), (-5, -4, 3, 60)], 1, "order"),
]


def make_candidate_certificate(
    certificate_id, postcode, inspection_day, lodgement_day, rooms, area
):
    dates = {
        "inspection_date": date_at_offset(inspection_day),
        "lodgement_date": date_at_offset(lodgement_day),
    }
    return certificate(
        certificate_id,
        postcode=postcode,
        number_habitable_rooms=rooms,
        total_floor_area=area,
        **dates,
    )


def from_links(sales, certificates):
    return choose_from_links(sales, first_tier.link(sales, certificates), certificates)


parametrize_implementations = pytest.mark.parametrize(
    "choose", [first_tier.choose, from_links], ids=["timelines", "links"]
)


@parametrize_implementations
def test_known_cases_select_expected_certificate(spark, choose):
    sales, certificates, expected = [], [], []
    for case_index, (candidates, expected_index, outcome) in enumerate(CASES):
        case_name = f"case {case_index:02}"
        sales.append(make_sale(case_name, postcode=case_name))
        certificates += [
            make_candidate_certificate(10 * case_index + index, case_name, *attributes)
            for index, attributes in enumerate(candidates)
        ]
        expected.append(
            (
                case_name,
                None if expected_index is None else 10 * case_index + expected_index,
                len(candidates),
                outcome,
            )
        )
    choices_df = choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )
    assert (
        rows(choices_df, "transaction_uid", "certificate_id", "candidates", "outcome")
        == expected
    )


def reference_choice(sale_day, candidates):
    """Select among (id, inspection day, lodgement day, rooms, area) tuples, applying each tie-breaker in turn."""

    def filter_by_min(options, key):
        min_value = min(map(key, options), default=None)
        return [candidate for candidate in options if key(candidate) == min_value]

    if len(candidates) == 1:
        return candidates[0][0], "single"
    remaining = filter_by_min(
        [c for c in candidates if c[1] is not None and c[4]],
        lambda c: (c[1] > sale_day, abs(c[1] - sale_day)),
    )
    if len(remaining) < 2:
        return (remaining[0][0], "inspection") if remaining else (None, "unusable")
    if any(c[2] is None for c in remaining):
        return None, "no_lodgement"
    remaining = filter_by_min(remaining, lambda c: abs(c[2] - sale_day))
    if len(remaining) == 1:
        return remaining[0][0], "lodgement"
    tie_breaker, size_index = (
        ("rooms", 3) if all(c[3] is not None for c in remaining) else ("area", 4)
    )
    remaining = filter_by_min(remaining, lambda c: -c[size_index])
    return min(remaining, key=lambda c: (c[2], c[4], c[0]))[0], (
        tie_breaker if len(remaining) == 1 else "order"
    )


@parametrize_implementations
def test_random_candidates_with_many_ties_match_reference(spark, choose):
    rng = random.Random(3)
    address_variants = [
        "Flat 1, 12 High Street",
        "Flat 1, 12, High Street",
        "Flat 1 12, High Street",
    ]
    sales, certificates, expected = [], [], []
    for dwelling_id in range(600):
        candidates = [
            (
                100 * dwelling_id + index,
                rng.choice([0, 0, 0, 3, 6, None]),
                rng.choice([0, 0, 0, 0, 1, 2, 4, 4, 4, 7] * 3 + [None]),
                rng.choice([3, 3, 4] * 3 + [None]),
                rng.choice([60, 60, 70, 70, 80, 0, None]),
            )
            for index in range(rng.choice([1, 2, 3, 5, 12, 40]))
        ]
        selected_variants = address_variants[: rng.choice([1, 3])]
        certificates += [
            make_candidate_certificate(c[0], str(dwelling_id), *c[1:])
            | {"address": rng.choice(selected_variants)}
            for c in candidates
        ]
        for sale_day in range(-1, 8):
            uid = f"{dwelling_id}/{sale_day}"
            sales.append(
                make_sale(
                    uid,
                    postcode=str(dwelling_id),
                    saon="FLAT 1",
                    date_of_transfer=midnight_at_offset(sale_day),
                )
            )
            expected.append(
                (uid, *reference_choice(sale_day, candidates), len(candidates))
            )
    choices_df = choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )
    assert rows(
        choices_df, "transaction_uid", "certificate_id", "outcome", "candidates"
    ) == sorted(expected)
    assert len({outcome for _, _, outcome, _ in expected}) == 8


def test_splitting_long_timeline_into_periods_preserves_choices(spark):
    rng = random.Random(5)
    inspection_days = [
        rng.randrange(0, 700, 9) for _ in range(3 * LONG_TIMELINE_THRESHOLD)
    ] + [-20_000, 20_000]
    candidates = [
        (
            certificate_id,
            inspection_day,
            inspection_day + rng.randrange(-2, 12),
            rng.choice([3, 4, None]),
            rng.choice([60, 70]),
        )
        for certificate_id, inspection_day in enumerate(inspection_days)
    ]
    sale_days = [-30_000, -15_000, *range(-40, 760), 15_000, 30_000]
    sales = [
        make_sale(
            str(sale_day),
            postcode="LONG",
            date_of_transfer=midnight_at_offset(sale_day),
        )
        for sale_day in sale_days
    ]
    certificates = [
        make_candidate_certificate(certificate_id, "LONG", *attributes)
        for certificate_id, *attributes in candidates
    ]
    choices_df = first_tier.choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )
    expected = sorted(
        (str(sale_day), *reference_choice(sale_day, candidates), len(candidates))
        for sale_day in sale_days
    )
    assert (
        rows(choices_df, "transaction_uid", "certificate_id", "outcome", "candidates")
        == expected
    )


@parametrize_implementations
def test_packed_ranks_are_lossless_for_extreme_ids_dates_and_sizes(spark, choose):
    rng = random.Random(7)
    ids = [-(2**63), -1, 0, 1, 2**16, 2**32, 2**48, 2**48 + 1, 2**63 - 1]
    days = [-737_000, -736_999, 0, 2_914_000, 2_914_001]
    sizes = [5e-324, 3.0, math.nextafter(3.0, 4), 1e308, math.inf]
    sales, certificates, expected = [], [], []
    for dwelling_id in range(300):
        candidates = [
            (
                base_id ^ dwelling_id << 4,
                *rng.choices(days, k=2),
                rng.choice([*sizes, -1.0, None]),
                rng.choice(sizes),
            )
            for base_id in rng.sample(ids, rng.choice([2, 9]))
        ]
        certificates += [
            make_candidate_certificate(certificate_id, str(dwelling_id), *attributes)
            for certificate_id, *attributes in candidates
        ]
        for sale_day in days[::2]:
            sales.append(
                make_sale(
                    f"{dwelling_id}/{sale_day}",
                    postcode=str(dwelling_id),
                    date_of_transfer=midnight_at_offset(sale_day),
                )
            )
            expected.append(
                (f"{dwelling_id}/{sale_day}", *reference_choice(sale_day, candidates))
            )
    choices_df = choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )
    assert rows(choices_df, "transaction_uid", "certificate_id", "outcome") == sorted(
        expected
    )


def test_address_hash_collisions_do_not_mix_certificates(spark, monkeypatch):
    monkeypatch.setattr(first_tier, "_place", lambda key: F.length("postcode"))
    sales = [
        make_sale("here"),
        make_sale("next door", paon="14"),
        make_sale("far", postcode="ZZ2 2BB"),
        make_sale("none", paon="16"),
    ]
    certificates = [
        certificate(1),
        certificate(2, "14, High Street"),
        certificate(3, postcode="ZZ2 2BB"),
    ]
    choices_df = first_tier.choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )
    actual = rows(choices_df, "transaction_uid", "certificate_id", "outcome")
    assert actual == [
        ("far", 3, "single"),
        ("here", 1, "single"),
        ("next door", 2, "single"),
    ]


# Each case is (price, area, rooms, violated bounds).
QUALITY_CASES = [
    (200_000, 400, 20, ""),
    (200_000, 400, 21, "rooms_high"),
    (200_000, 10, 1, ""),
    (200_000, 9.9, 1, "area_low"),
    (200_000, 1000, 10, ""),
    (200_000, 1001, 10, "area_high"),
    (3_000_000, 50, 2, ""),
    (3_000_001, 50, 2, "priceper_high"),
    (200_000, 20, 4, ""),
    (200_000, 20, 5, "floorper_low"),
    (200_000, 250, 1, ""),
    (200_000, 251, 1, "floorper_high"),
    (200_000, 50, None, ""),
    (200_000, 50, 0, "floorper_high"),
    (200_000, None, 3, ""),
    (200_000, 0, 3, "area_low,priceper_high,floorper_low"),
    (0, 0, 0, "area_low"),
    (None, -1, 0, "area_low,floorper_low"),
]


@pytest.fixture(scope="module")
def quality_choices(spark):
    sales = [
        make_sale(f"{n:02}", postcode=str(n), price=case[0])
        for n, case in enumerate(QUALITY_CASES)
    ]
    certificates = [
        make_candidate_certificate(n, str(n), -5, -4, rooms, area)
        for n, (_, area, rooms, _) in enumerate(QUALITY_CASES)
    ]
    return first_tier.choose(
        make_sales_df(spark, sales), make_certificates_df(spark, certificates)
    )


def test_quality_bounds_are_inclusive_and_allow_nulls(quality_choices):
    expected_reasons = [(f"{n:02}", case[-1]) for n, case in enumerate(QUALITY_CASES)]
    assert rows(pricing.price(quality_choices), "transaction_uid") == [
        (uid,) for uid, violations in expected_reasons if not violations
    ]
    assert rows(
        pricing.find_rejected_sales(quality_choices), "transaction_uid", "reasons"
    ) == [case for case in expected_reasons if case[1]]


def test_quality_bounds_are_configurable(quality_choices):
    valid_rows = rows(
        pricing.price(quality_choices, QualityBounds(max_rooms=21, min_area=400)),
        "transaction_uid",
    )
    assert valid_rows == [("00",), ("01",), ("04",), ("14",)]
