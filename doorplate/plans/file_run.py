"""End-to-end pipeline in four stages, from raw CSV files to the published prices per square metre.

=========  ================================================================================
combine    certificate folder -> ``file_report``, ``extracts``, ``combined``
load       sales file and ``combined`` -> ``faulty_sales``, ``sales``, ``certificates``
link       ``sales`` and ``certificates`` -> ``links``
publish    the linked tables -> ``match_rate``, ``diagnostics``, ``priced``, export ``prices``
=========  ================================================================================

Each output is tagged with a hash of its inputs and settings. A stage is skipped if its outputs already have the
expected tag, so an interrupted run resumes where it stopped and new input files rerun only the affected stages.
The check triggers no Spark job: inputs are versioned by file listing, and address edits are checksummed on load.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.analytics.diagnostics import compute_pair_plot
from doorplate.analytics.link_reports import match_rate
from doorplate.operators import cascade, cleaning, pricing
from doorplate.operators.cascade import Edits
from doorplate.operators.choice import choose_from_links
from doorplate.operators.cleaning import (
    CERTIFICATE_CONTENT_COLUMNS,
    SALE_CONTENT_COLUMNS,
    SaleScope,
)
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import with_sequential_id
from doorplate.operators.pricing import QualityBounds
from doorplate.rules.book import STANDARD_RULES
from doorplate.rules.model import Rule
from doorplate.session import run_concurrently, materialize_sized, input_size_tuning
from doorplate.sources import exports
from doorplate.sources.certificate_files import LAYOUT, parse_certificates, read_folder
from doorplate.sources.deliveries import Listing, listing, read_lines
from doorplate.sources.sales_file import parse_sales
from doorplate.sources.store import Store

log = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "combine": ("file_report", "extracts", "combined"),
    "load": ("faulty_sales", "sales", "certificates"),
    "link": ("links",),
    "publish": ("match_rate", "diagnostics", "priced", "prices"),
}
STAGES = tuple(STAGE_OUTPUTS)

# The source files have no usable IDs, so the pipeline generates surrogate keys. Map them to the names operators expect.
_ID_COLUMN_RENAMES = {"transactionid": "transaction_uid", "id": "certificate_id"}


def combine_certificates(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate certificates across files, assign IDs by lodgement date and floor area, and upper-case addresses."""
    with_position_df = parsed_df.withColumn("place", F.struct("file_name", "line_id"))
    deduplicated_df = cleaning.merge_copies(
        with_position_df, CERTIFICATE_CONTENT_COLUMNS, "place"
    )
    sort_keys = [
        F.asc_nulls_last("lodgement_date"),
        F.asc_nulls_last("total_floor_area"),
        "place",
    ]
    return cleaning.conform_certificates(
        with_sequential_id(deduplicated_df, sort_keys, "id").drop("place")
    )


def prepare_sales(parsed_df: DataFrame, scope: SaleScope) -> DataFrame:
    """Deduplicate in-scope sales, assign IDs in postcode order, and conform them to the linkage schema."""
    deduplicated_df = cleaning.merge_copies(
        scope.apply(parsed_df), SALE_CONTENT_COLUMNS, "line_id"
    )
    sort_keys = [F.asc_nulls_last("postcode"), "line_id"]
    return cleaning.conform_sales(
        with_sequential_id(deduplicated_df, sort_keys, "transactionid").drop("line_id")
    )


def _find_shared_postcodes(raw_sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return the postcodes present in both sales and certificates, using a single aggregation."""
    sale_postcodes = raw_sales.selectExpr(
        "coalesce(postcode, '') AS postcode", "true AS sold"
    )
    all_postcodes = sale_postcodes.unionByName(
        certificates.selectExpr("postcode", "false AS sold")
    )
    return (
        all_postcodes.groupBy("postcode")
        .agg(F.expr("min(sold) < max(sold) AS shared"))
        .filter("shared")
        .drop("shared")
    )


@dataclass(frozen=True)
class FileRun:
    store: Store
    sales_file: str | None = None
    certificate_folder: str | None = None
    edits: Edits = Edits()
    rules: Sequence[Rule] = STANDARD_RULES
    scope: SaleScope = SaleScope()
    bounds: QualityBounds = QualityBounds()

    def run(self, stages: Sequence[str] = STAGES, force: bool = False) -> list[str]:
        """Run the requested stages, skipping up-to-date ones unless ``force`` is set, and return those that ran."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
            )
        handlers = {
            "combine": self._combine,
            "load": self._load,
            "link": self._link,
            "publish": self._publish,
        }
        spark = self.store.spark
        paths = {"combine": self.certificate_folder, "load": self.sales_file}
        executed_stages = []
        listings = {
            stage: listing(spark, path)
            for stage, path in paths.items()
            if path and stage in stages
        }
        input_size = (
            sum(file_listing.size for file_listing in listings.values())
            if len(listings) == len(paths)
            else None
        )
        with input_size_tuning(spark, input_size):
            for stage in sorted(set(stages), key=STAGES.index):
                upstream_tag, inputs = self._tag_before(stage), repr(
                    self._own_inputs(stage, listings)
                )
                tag = (
                    f"{upstream_tag}/{hashlib.sha256(inputs.encode()).hexdigest()[:16]}"
                )
                if force or self._stored_tag(stage) != tag:
                    log.info("Running stage %s", stage)
                    handlers[stage](tag)
                    executed_stages.append(stage)
        return executed_stages

    def _own_inputs(self, stage: str, listings: Mapping[str, Listing]) -> object:
        if stage == "link":
            return self.edits.version(), tuple(self.rules)
        if stage == "publish":
            return self.bounds
        if stage not in listings:
            raise ValueError(
                f"This stage needs the {'sales file' if stage == 'load' else 'certificate folder'}."
            )
        return listings[stage].version, self.scope if stage == "load" else None

    def _stored_tag(self, stage: str) -> str | None:
        """Return the tag shared by all outputs of the stage, or None if the stage did not complete."""
        tag, *other_tags = {self.store.tag(output) for output in STAGE_OUTPUTS[stage]}
        return None if other_tags else tag

    def _tag_before(self, stage: str) -> str:
        """Return the previous stage's tag. IDs change with the input files, so outputs of different runs must not mix."""
        upstream_tag = ""
        for upstream_stage in STAGES[: STAGES.index(stage)]:
            tag = self._stored_tag(upstream_stage)
            if tag is None or not tag.startswith(upstream_tag):
                raise RuntimeError(
                    f"Stage {upstream_stage} is missing or out of date in {self.store.root}; run it first."
                )
            upstream_tag = tag
        return upstream_tag

    def _read(self, table_name: str) -> DataFrame:
        return self.store.read(table_name).withColumnsRenamed(_ID_COLUMN_RENAMES)

    def _combine(self, tag: str) -> None:
        store = self.store
        lines, files = read_folder(store.spark, self.certificate_folder)
        parsed_df = parse_certificates(lines, files)
        run_concurrently(
            store.spark,
            lambda: store.write("file_report", files.drop(*LAYOUT).coalesce(1), tag),
            lambda: store.export(
                "extracts", partial(exports.write_extracts, parsed_df, files), tag
            ),
            lambda: store.export(
                "combined",
                partial(exports.write_combined, combine_certificates(parsed_df)),
                tag,
            ),
        )

    def _load(self, tag: str) -> None:
        spark = self.store.spark
        combined_df = exports.read_combined(spark, self.store.path("combined"))
        parsed_sales, certificates = run_concurrently(
            spark,
            lambda: materialize_sized(parse_sales(read_lines(spark, self.sales_file))),
            lambda: materialize_sized(cleaning.scrub_certificates(combined_df)),
        )
        sales, shared_postcodes, _ = run_concurrently(
            spark,
            lambda: prepare_sales(parsed_sales, self.scope),
            lambda: materialize_sized(
                _find_shared_postcodes(self.scope.apply(parsed_sales), certificates)
            ),
            lambda: self.store.write(
                "faulty_sales",
                parsed_sales.filter("problem IS NOT NULL").drop("line_id"),
                tag,
            ),
        )
        sales, certificates = (
            lookup(df, shared_postcodes, ["postcode"], "left_semi")
            for df in (sales, certificates)
        )
        self.store.write_all(
            {"sales": sales, "certificates": certificates.orderBy("postcode", "id")},
            tag,
        )

    def _link(self, tag: str) -> None:
        links = cascade.link(
            self._read("sales"),
            self._read("certificates"),
            self.rules,
            self.edits,
            stored=True,
        )
        self.store.write(
            "links", links.toDF(*_ID_COLUMN_RENAMES, "rule_no", "tier"), tag
        )

    def _publish(self, tag: str) -> None:
        store, sales = self.store, self._read("sales")
        choices = choose_from_links(
            sales, self._read("links"), self._read("certificates")
        )
        sale_metrics = materialize_sized(pricing.compute_sale_metrics(choices))
        prices = sale_metrics.filter(self.bounds.passed()).select(
            *exports.PUBLISHED_HEADERS
        )
        run_concurrently(
            store.spark,
            lambda: store.write("match_rate", match_rate(sales, sale_metrics), tag),
            lambda: store.write(
                "diagnostics", compute_pair_plot(sale_metrics, self.bounds), tag
            ),
            lambda: store.write("priced", prices, tag),
            lambda: store.export("prices", partial(exports.write_prices, prices), tag),
        )
