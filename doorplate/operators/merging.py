"""Work out what a change feed or an older export adds to a table. Each result is empty once it has been applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import DIGIT, literal
from doorplate.operators.cleaning import SALE_CONTENT
from doorplate.operators.cleaning import CERTIFICATE_NAMES, standardise_certificates
from doorplate.operators.joins import lookup
from doorplate.operators.ordering import numbered
from doorplate.sources.tables import CERTIFICATE_FIELDS, SALE_FIELDS

# Added, changed and deleted.
KNOWN_STATUS = "coalesce(record_status IN ('A', 'C', 'D'), false)"
REGISTER_COLUMNS = [*SALE_FIELDS, "update_id", "published_at"]

_IDENTITY = ["postcode", "inspection_date", "lodgement_date", "address_key"]


def open_register(raw_sales: DataFrame) -> DataFrame:
    """A register that no update has touched. Each register row remembers the update that last decided it."""
    no_update = [
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS published_at",
    ]
    return raw_sales.selectExpr(*SALE_FIELDS, *no_update)


def live_sales(register: DataFrame) -> DataFrame:
    """The register without its deletions, which it keeps so that an older update cannot revive a sale."""
    return register.filter("update_id IS NULL OR record_status <> 'D'").drop(
        "published_at"
    )


def pending_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Per sale, the latest update with a known status, if it is later than the one that the register holds."""
    latest = (
        updates.filter(KNOWN_STATUS)
        .groupBy("transaction_uid")
        .agg(
            F.max(F.struct("published_at", "update_id", *SALE_CONTENT)).alias("latest")
        )
        .select("transaction_uid", "latest.*")
    )
    applied = register.filter("update_id IS NOT NULL").selectExpr(
        "transaction_uid", "(published_at, update_id) AS held"
    )
    outdated = "held >= (published_at, update_id)"
    return lookup(latest, applied, ["transaction_uid"], "left_anti", outdated).select(
        *REGISTER_COLUMNS
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys whose rows differ, with the structs ``old`` and ``new``; each is null where its table has no row."""
    columns = [name for name in new.columns if name not in keys]
    before = old.select(*keys, F.struct(*columns).alias("old"))
    after = new.select(*keys, F.struct(*columns).alias("new"))
    return before.join(after, list(keys), "full").filter("NOT old <=> new")


def current_certificates(raw_certificates: DataFrame) -> DataFrame:
    """Each delivered certificate once, in the layout that also takes archived ones."""
    others = (name for name in CERTIFICATE_FIELDS if name != "postcode")
    return raw_certificates.selectExpr(
        "'current' AS origin",
        "string(certificate_id) AS record_id",
        "postcode",
        *others,
    ).distinct()


def missing_from_archive(certificates: DataFrame, archive: DataFrame) -> DataFrame:
    """The archived certificates that the table lacks, conformed to its layout.

    The two exports share no id. A certificate is known by its postcode, its dates and the letters and digits of its
    address lines; among archived copies the latest filing counts, then the smallest key.
    """
    lines = "nullif(address1, ''), nullif(address2, ''), nullif(address3, '')"
    conformed = archive.selectExpr(
        "*",
        "'archive' AS origin",
        "archive_key AS record_id",
        f"nullif(concat_ws(', ', {lines}), '') AS address",
        "date(lodged_at) AS lodgement_date",
        "floor_area AS total_floor_area",
        "double(habitable_rooms) AS number_habitable_rooms",
        "timestamp_ntz'1970-01-01 00:00:00' - lodged_at AS age",
    )
    latest = (
        _with_address_key(conformed)
        .groupBy(*_IDENTITY)
        .agg(
            F.min_by(
                F.struct(*certificates.columns), F.struct("age", "archive_key")
            ).alias("record")
        )
    )
    known = _with_address_key(certificates).select(*_IDENTITY).distinct()
    return lookup(latest, known, _IDENTITY, "left_anti").select("record.*")


def with_archived(certificates: DataFrame, archived: DataFrame) -> DataFrame:
    """Cleaned certificates and the rows of ``missing_from_archive`` as one table, with ``origin`` and ``record_id``.

    Archived rows get the ids after the largest current one, in the order of their keys, and so lose final ties.
    """
    last_id = certificates.agg(F.zeroifnull(F.max("certificate_id"))).scalar()
    added = numbered(
        standardise_certificates(archived),
        ["record_id", *CERTIFICATE_NAMES.values()],
        "certificate_id",
    )
    current = certificates.selectExpr(
        "*", "'current' AS origin", "string(certificate_id) AS record_id"
    )
    return current.unionByName(
        added.withColumn("certificate_id", F.col("certificate_id") + last_id)
    )


def _with_address_key(certificates: DataFrame) -> DataFrame:
    others = literal(rf"[^\p{{L}}{DIGIT}]+")
    letters_and_digits = f"regexp_replace(upper(concat_ws('', address1, address2, address3)), {others}, '')"
    return certificates.withColumn("address_key", F.expr(letters_and_digits))
