"""End-to-end tests of the four-stage pipeline on CSV files. All sales and certificates are synthetic."""

import dataclasses
import datetime as dt
from pathlib import Path

import pytest

from doorplate import cli
from doorplate.operators.cleaning import SaleScope
from doorplate.operators.pricing import NO_BOUNDS, QualityBounds
from doorplate.plans import file_run
from doorplate.plans.file_run import STAGES, FileRun
from doorplate.rules.book import STANDARD_RULES
from doorplate.rules.model import with_trimmed_sale_keys
from doorplate.sources.edit_lists import (
    read_corrections_file,
    load_standard_corrections,
)
from doorplate.sources.store import Store
from tests.support import rows

HEADER = (
    "address1,address2,address3,address,postcode,property_type,inspection_date,lodgement_date,total_floor_area,"
    "number_habitable_rooms"
)
SALES = """\
"{1}","200000","2020-06-15 00:00","ZZ2 2BB","D","N","F","12","","HIGH STREET","","NEWTOWN","NORTH","MIDSHIRE","A","A"
"{2}","200000","2020-06-15 00:00","ZZ2 2BB","D","N","F","12","","HIGH STREET","","NEWTOWN","NORTH","MIDSHIRE","A","A"
{3},90000,2021-01-05,ZZ1 1AA,F,N,L,3,FLAT 1,MILL LANE,NA,NEWTOWN,"NORTH, UPPER",,A,A
{4},150000,2021-02-01,ZZ1 1AA,T,N,F,5,,MILL LANE,,NEWTOWN,NORTH,MIDSHIRE,A,A
{5},160000,2022-03-01,ZZ2 2BB,D,N,F,12,,HIGH STREET,,NEWTOWN,NORTH,MIDSHIRE,B,A
{6},unknown,2022-03-01,ZZ0 0ZZ,D,N,F,1,,FAR ROAD,,NEWTOWN,NORTH,MIDSHIRE,A,A
"""
CERTIFICATE_FILES = {
    "certificates-2018.csv": f"{HEADER}\n",
    "certificates-2019.csv": (
        f"\ufeff{HEADER}\r\n"
        '"12, High Street",,,"12, High Street",ZZ2 2BB,House,2019-03-01,2019-03-04,80,4\r\n'
        '"5, Mlil Lane",,,"5, Mlil Lane",ZZ1 1AA,House,2019-04-01,2019-04-04,75,4\r\n'
    ),
    "certificates-2020.csv": (
        f"notes,{','.join(reversed(HEADER.split(',')))}\n"
        '"a ""b"", c",2,NA,2020-01-02,2020-01-01,Flat,ZZ1 1AA,"Flat 1, 3 Mill Lane",,3 Mill Lane,Flat 1\n'
        'copy,4,80,2019-03-04,2019-03-01,House,ZZ2 2BB,"12, High Street",NA,NA,"12, High Street"'
    ),
    "certificates-bad.csv": HEADER.replace(",total_floor_area", "") + "\nx\n",
    "certificates-void.csv": "",
    "recommendations-2019.csv": "anything\n",
    "old/certificates-2001.csv": f"{HEADER}\nx\n",
}


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(SALES)
    for name, content in CERTIFICATE_FILES.items():
        path = tmp_path / "new delivery" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    return FileRun(
        Store(spark, str(tmp_path / "work")),
        str(tmp_path / "sales.csv"),
        str(tmp_path / "new delivery"),
    )


def read_exported_lines(store):
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(store.path("prices")).glob("*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_cli_produces_sorted_export_from_csv_files(run, tmp_path, caplog, capsys):
    (tmp_path / "spellings.csv").write_text(
        "postcode,add1,street\nZZ1 1AA, MLIL ,MILL\n"
    )
    input_args = ["--sales", run.sales_file, "--certificates", run.certificate_folder]
    command = ["run", "--workspace", run.store.root, *input_args]
    cli.main([*command, "--dictionary", str(tmp_path / "spellings.csv")])

    assert read_exported_lines(run.store) == [
        "Date of Transfer,Postcode,County,District,Price,tfarea,priceper,Property Type,PPD Category Type",
        '2021-01-05,ZZ1 1AA,,"NORTH, UPPER",90000,NA,NA,F,A',
        "2021-02-01,ZZ1 1AA,MIDSHIRE,NORTH,150000,75.0,2000.0,T,A",
        "2020-06-15,ZZ2 2BB,MIDSHIRE,NORTH,200000,80.0,2500.0,D,A",
    ]
    assert rows(run.store.read("links")) == [(2, 3, 1, 1), (3, 2, 70, 66), (4, 1, 3, 1)]
    assert rows(run.store.read("file_report"), "file_name", "status", "data_lines") == [
        ("certificates-2018.csv", "read", 0),
        ("certificates-2019.csv", "read", 2),
        ("certificates-2020.csv", "read", 2),
        ("certificates-bad.csv", "skipped", 1),
        ("certificates-void.csv", "skipped", 0),
        ("old/certificates-2001.csv", "ignored", None),
        ("recommendations-2019.csv", "ignored", None),
    ]
    assert rows(run.store.read("faulty_sales"), "transaction_uid", "problem") == [
        ("{6}", "price")
    ]
    extract_partitions = {
        path.name for path in Path(run.store.path("extracts")).glob("suffix=*")
    }
    assert extract_partitions == {"suffix=-2018", "suffix=-2019", "suffix=-2020"}
    assert (2021, "Overall", 2, 2, 100.0) in rows(run.store.read("match_rate"))
    assert "certificates-bad.csv, which lacks total_floor_area" in caplog.text
    assert run.store.path("prices") in capsys.readouterr().out
    area_histogram_df = run.store.read("diagnostics").filter(
        "stage = 'after' AND metric_a = 'tfarea'"
    )
    assert rows(area_histogram_df, "bucket_a", "records", "low_a", "high_a") == [
        (0, 1, 75, 80),
        (29, 1, 75, 80),
    ]
    assert "link nothing" not in caplog.text


def test_cli_forwards_settings_and_warns_without_a_dictionary(
    spark, tmp_path, monkeypatch, caplog
):
    def capture_settings(*cli_args):
        def intercept_run(run, *_):
            raise InterruptedError(run)

        monkeypatch.setattr(FileRun, "run", intercept_run)
        with pytest.raises(InterruptedError) as exc_info:
            cli.main(["run", "--workspace", str(tmp_path), *cli_args])
        run = exc_info.value.args[0]
        return run.scope, run.bounds, list(run.rules)

    assert capture_settings() == (SaleScope(), QualityBounds(), list(STANDARD_RULES))
    assert "rules 70, 71, 72, 92, 93, 94, 95, 96 link nothing" in caplog.text
    scope_args = [
        "--dropped-types",
        "O,F",
        "--dropped-categories",
        "",
        "--before",
        "2030-01-01",
        "--needs-postcode",
    ]
    assert capture_settings(
        *scope_args, "--no-bounds", "--max-area", "600", "--trim-keys"
    ) == (
        SaleScope(("O", "F"), (), dt.date(2030, 1, 1), needs_postcode=True),
        dataclasses.replace(NO_BOUNDS, max_area=600),
        with_trimmed_sale_keys(STANDARD_RULES),
    )


def test_small_input_run_uses_fewer_spark_jobs_and_matches_adaptive_output(
    spark, run, monkeypatch
):
    def run_and_count_jobs(job_group):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        run.run(force=True)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < run_and_count_jobs("planned once") <= 35
    export = read_exported_lines(run.store)
    monkeypatch.setattr("doorplate.session.SMALL_INPUT_BYTES", 0)
    assert 35 < run_and_count_jobs("adaptive") <= 80
    assert read_exported_lines(run.store) == export and len(export) == 3


def test_interrupted_run_resumes_and_changes_rerun_only_affected_stages(
    run, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    run = dataclasses.replace(run, rules=run.rules[:3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(file_run.cascade, "link", raise_interrupted)
        run.run()
    assert run.run() == ["link", "publish"]
    first_export = read_exported_lines(run.store)
    assert run.run() == []
    assert (
        run.run(["publish"], force=True) == ["publish"]
        and read_exported_lines(run.store) == first_export
    )

    assert dataclasses.replace(run, bounds=QualityBounds(max_area=50)).run() == [
        "publish"
    ]
    assert rows(run.store.read("priced"), "price") == [(90_000,)]
    assert dataclasses.replace(
        run, scope=SaleScope(dropped_categories=())
    ).run() == list(STAGES[1:])
    assert rows(run.store.read("priced"), "price") == [
        (90_000,),
        (160_000,),
        (200_000,),
    ]
    (Path(run.certificate_folder) / "certificates-2021.csv").write_text(f"{HEADER}\n")
    assert run.run(["combine"]) == ["combine"]
    with pytest.raises(RuntimeError, match="Stage load is missing or out of date"):
        run.run(["publish"])


def test_run_raises_on_missing_prerequisites_and_unknown_stages(run):
    with pytest.raises(RuntimeError, match="Stage combine is missing"):
        run.run(["link"])
    with pytest.raises(ValueError, match="certificate folder"):
        FileRun(run.store).run()
    with pytest.raises(ValueError, match="Unknown stages"):
        run.run(["polish"])


def test_read_corrections_file_preserves_order_whitespace_and_empty_strings(spark):
    path = Path(cli.__file__).parent / "rules" / "corrections.csv"
    expected = rows(load_standard_corrections(spark))
    assert (
        len(expected) == 120
        and rows(read_corrections_file(spark, str(path))) == expected
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "duplicate_sales: Map every repeated registration" in capsys.readouterr().out
    cli.main(
        ["job", "duplicate_sales", "--data", awkward_dir, "--workspace", str(tmp_path)]
    )
    assert (
        spark.read.parquet(capsys.readouterr().out.strip()).filter("copies > 1").count()
        > 0
    )
