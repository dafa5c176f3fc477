"""Tests for correction lists that span multiple batches."""

import pytest

from doorplate.catalogue import discover_jobs
from doorplate.definitions import build_job_sql
from doorplate.operators import corrections
from tests.support import (
    assert_same_rows,
    certificate,
    make_certificates_df,
    make_correction,
    make_df,
    rows,
    run_sql,
)


def test_chained_edits_apply_in_order_across_batches(spark):
    """Each synthetic edit increments the house number and matches only the output of the previous edit."""
    num_edits = 2 * corrections.EDITS_PER_BATCH + 1
    chained_edits = [
        make_correction(n, "add", f"^{n},", f"{n + 1},", postcode="LONG")
        for n in reversed(range(num_edits))
    ]
    edits_df = make_df(
        spark,
        "address_corrections",
        [
            *chained_edits,
            make_correction(num_edits, "add", "MILL", "HILL", postcode="SHORT"),
        ],
    )
    postcodes = ["LONG", "SHORT", "UNEDITED", None]
    certificates = make_certificates_df(
        spark,
        [certificate(n, "0, Mill", postcode=code) for n, code in enumerate(postcodes)],
    )
    corrected_df = corrections.apply_corrections(
        certificates,
        edits_df.repartition(3),
        corrections.CERTIFICATE_TARGET_FIELDS,
        120,
    )
    assert rows(corrected_df, "postcode", "add", "add1", "changed") == [
        ("", "0, MILL", "0, MILL", False),
        ("LONG", f"{num_edits}, MILL", "0, MILL", True),
        ("SHORT", "0, HILL", "0, MILL", True),
        ("UNEDITED", "0, MILL", "0, MILL", False),
    ]


@pytest.mark.parametrize("name", ["corrected_address_versions", "correction_usage"])
def test_batch_size_does_not_change_the_result(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(corrections, "EDITS_PER_BATCH", 3)
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir),
        run_sql(awkward_dir, build_job_sql(name)),
    )
