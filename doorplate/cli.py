"""Command-line interface: run the four-stage pipeline on raw files, or any built-in job on a directory of tables."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from doorplate.catalogue import discover_jobs
from doorplate.operators.cascade import Edits
from doorplate.operators.cleaning import SaleScope
from doorplate.operators.pricing import NO_BOUNDS, QualityBounds
from doorplate.plans.file_run import STAGE_OUTPUTS, STAGES, FileRun
from doorplate.rules.book import STANDARD_RULES
from doorplate.rules.model import RESPELLED_ADD1, with_trimmed_sale_keys
from doorplate.session import build_session, build_local_session
from doorplate.sources.edit_lists import (
    read_corrections_file,
    read_dictionary_file,
    load_standard_corrections,
)
from doorplate.sources.store import Store

log = logging.getLogger(__name__)

Settings = TypeVar("Settings", SaleScope, QualityBounds)


def _parse_codes(listed: str) -> tuple[str, ...]:
    return tuple(filter(None, listed.split(",")))


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    scope = parser.add_argument_group("which sales are used")
    scope.add_argument(
        "--dropped-types",
        type=_parse_codes,
        metavar="CODES",
        help="separated by commas; default O",
    )
    scope.add_argument(
        "--dropped-categories",
        type=_parse_codes,
        metavar="CODES",
        help="default B; '' keeps all",
    )
    scope.add_argument(
        "--before",
        type=dt.date.fromisoformat,
        metavar="DATE",
        help=f"default {SaleScope.before}",
    )
    scope.add_argument(
        "--needs-postcode",
        action="store_true",
        help="leave out sales without a postcode",
    )

    bounds = parser.add_argument_group("which prices are published")
    for name, default in dataclasses.asdict(QualityBounds()).items():
        bounds.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            metavar="N",
            help=f"default {default}",
        )
    bounds.add_argument(
        "--no-bounds", action="store_true", help="apply only the bounds that are given"
    )


def _apply_overrides(defaults: Settings, options: argparse.Namespace) -> Settings:
    overrides = {name: getattr(options, name) for name in dataclasses.asdict(defaults)}
    return dataclasses.replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorplate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run = subparsers.add_parser(
        "run", help="turn delivered CSV files into prices per square metre"
    )
    run.add_argument(
        "--workspace",
        required=True,
        help="shared folder for the stages' tables and the export",
    )
    run.add_argument("--sales", help="the headerless sales CSV file")
    run.add_argument("--certificates", help="the folder of certificates-*.csv files")
    run.add_argument("--dictionary", help="CSV file of spellings: postcode,add1,street")
    run.add_argument(
        "--corrections", help="CSV file of corrections, in place of the standard list"
    )
    run.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    run.add_argument(
        "--force", action="store_true", help="run stages even if they are up to date"
    )
    run.add_argument(
        "--trim-keys",
        action="store_true",
        help="trim the sale keys of all rules, not only of 1 to 3",
    )
    _add_settings_arguments(run)

    job = subparsers.add_parser(
        "job", help="run one job on a folder of Parquet tables and store its result"
    )
    job.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="see the list command",
    )
    job.add_argument("--data", required=True, help="the folder of input tables")
    job.add_argument(
        "--workspace",
        required=True,
        help="shared folder for the result and any tables the job keeps",
    )

    for subparser in (run, job):
        subparser.add_argument(
            "--local",
            metavar="MEMORY",
            help="run on this machine with so much memory, such as 16g",
        )

    subparsers.add_parser("list", help="list the jobs")
    return parser


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.workspace)
    stages = options.stage or STAGES
    edits = Edits.load(
        read_dictionary_file(spark, options.dictionary) if options.dictionary else None,
        (
            read_corrections_file(spark, options.corrections)
            if options.corrections
            else load_standard_corrections(spark)
        ),
    )
    if edits.dictionary is None and "link" in stages:
        inactive_rules = ", ".join(
            str(rule.number) for rule in STANDARD_RULES if rule.reads(RESPELLED_ADD1)
        )
        log.warning("Without --dictionary, rules %s link nothing.", inactive_rules)
    rules = (
        with_trimmed_sale_keys(STANDARD_RULES) if options.trim_keys else STANDARD_RULES
    )
    scope = _apply_overrides(SaleScope(), options)
    bounds = _apply_overrides(
        NO_BOUNDS if options.no_bounds else QualityBounds(), options
    )
    executed = FileRun(
        store, options.sales, options.certificates, edits, rules, scope, bounds
    ).run(stages, options.force)
    for stage in stages:
        print(f"{stage}: {'done' if stage in executed else 'up to date'}")
        for output in STAGE_OUTPUTS[stage]:
            print(f"  {output}: {store.path(output)}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.workspace)
    job = discover_jobs()[options.name]
    needs_workspace = "workspace" in inspect.signature(job).parameters
    store.write(
        options.name,
        job(
            spark,
            options.data,
            **({"workspace": store.root} if needs_workspace else {}),
        ),
    )
    print(store.path(options.name))


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("doorplate").setLevel(logging.INFO)
    handler = _run_pipeline if options.command == "run" else _run_job
    spark = SparkSession.getActiveSession() or (
        build_local_session(options.local) if options.local else build_session()
    )
    handler(spark, options)
