"""Choose one certificate per sale.

Each step applies only if more than one candidate remains:

1. A single candidate wins without validation. Otherwise only those with a positive area and an inspection date are usable.
2. Keep the latest inspection on or before the sale or, if there is none, the earliest after it.
3. If any of those lacks a lodgement date, choose none. Otherwise keep the lodgement nearest to the sale.
4. Keep those with the most rooms if all have a room count, otherwise those with the largest area.
5. Break ties by earliest lodgement, then smallest area, then smallest id.

Steps 1 to 3 are bit-packed into one number, the *date rank*. Among any number of certificates with equal ranks, four
*finalists* are enough to decide steps 4 and 5. Both can be aggregated in any order, so a sale may have any number of
candidates.

``choose_certificates`` works on linked pairs. ``build_timelines`` and ``choose_from_timeline_entries`` avoid building
pairs: a sale is joined only to the certificates at its address that can affect the result on the sale date, and the
winner is selected within the sale's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import all_of
from doorplate.operators import timeline
from doorplate.operators.blocks import lookup_in_block
from doorplate.operators.joins import fingerprint, join_on_fingerprint
from doorplate.operators.timeline import nearest_from_sql, nearest_until_sql
from doorplate.session import with_optimizer_barrier

CERTIFICATE_ATTRIBUTES = [
    "certificate_id",
    "inspectiondate",
    "lodgementdate",
    "tfarea",
    "numberrooms",
]
IS_USABLE_SQL = "tfarea > 0 AND inspectiondate IS NOT NULL"

# Columns holding a compact, fixed-width fingerprint of the sale id.
SALE_ID = ["sale_high", "sale_low"]

_SALE_KEY_COLUMNS = ["transaction_uid"]

# Fields are ordered so that the smaller of two structs wins step 5.
_ORDERED_ATTRIBUTES_SQL = (
    "struct(lodgementdate, tfarea, certificate_id, inspectiondate, numberrooms)"
)

# The first and last certificate among those with the most rooms, and among those with the largest area. A null room
# count sorts first, so the finalists also reveal whether any room count is missing.
_FINALIST_AGGREGATES = [
    f"{agg_func}(struct({sign}facts.{size_column} AS size, facts)).facts"
    for size_column in ("numberrooms", "tfarea")
    for agg_func, sign in (("min", "-"), ("max", ""))
]

# Apply steps 4 and 5 to an array of ``finalists``, producing the ``winner`` and the ``outcome``.
_ROOMS_KNOWN_SQL = "forall(finalists, other -> other.numberrooms IS NOT NULL)"
_LARGEST_FINALISTS_SQL = f"""filter(finalists, one -> if({_ROOMS_KNOWN_SQL}, one.numberrooms = array_max(finalists.numberrooms),
                                                            one.tfarea = array_max(finalists.tfarea)))"""
_SIZE_TIEBREAK_SQL = f"""struct(array_min({_LARGEST_FINALISTS_SQL}) AS winner,
                      CASE WHEN size(array_distinct({_LARGEST_FINALISTS_SQL}.certificate_id)) > 1 THEN 'order'
                           WHEN {_ROOMS_KNOWN_SQL} THEN 'rooms' ELSE 'area' END AS outcome)"""

# Any two dates in the years 1 to 9999 are fewer than 2^22 days apart.
_GAP_BITS = 22
_AFTER_SALE = 1 << 2 * _GAP_BITS
_UNUSABLE = 2 << 2 * _GAP_BITS
_SPARE_BITS = 16


def _is_usable_sql(certificate: str) -> str:
    return f"coalesce({certificate}.tfarea > 0 AND {certificate}.inspectiondate IS NOT NULL, false)"


def _date_rank_sql(certificate: str) -> str:
    """Return SQL for the bit-packed date rank of a certificate struct.

    From the high bits down: unusable flag, inspected-after-sale flag, inspection gap, lodgement gap. A null lodgement
    date ranks first, so the best rank reveals whether one is missing.
    """

    def gap_sql(date_column: str) -> str:
        return f"least(abs(bigint(unix_date({certificate}.{date_column})) - unix_date(dateoftransfer)) + 1, {2**_GAP_BITS - 1}L)"

    inspection_bits = (
        f"if({certificate}.inspectiondate > dateoftransfer, {_AFTER_SALE}L, 0L)"
    )
    inspection_bits += f" | shiftleft({gap_sql('inspectiondate')}, {_GAP_BITS})"
    lodgement_bits = (
        f"if({certificate}.lodgementdate IS NULL, 0L, {gap_sql('lodgementdate')})"
    )
    return f"if({_is_usable_sql(certificate)}, {inspection_bits} | {lodgement_bits}, {_UNUSABLE}L)"


def _best_rank_is_tied_sql(packed_rank: str, low_bits: int) -> str:
    """Return a SQL aggregate that checks whether the values with the smallest high bits differ in their low bits."""
    return f"min({packed_rank}) <> (min(({packed_rank}) ^ {2**low_bits - 1}) ^ {2**low_bits - 1})"


def choose_certificates(linked_pairs: DataFrame, sale_dates: DataFrame) -> DataFrame:
    """Return one row per linked sale: ``SALE_ID``, the winner's attributes or nulls, ``candidates`` and ``outcome``.

    ``linked_pairs`` has one row per sale and certificate, with the ``SALE_ID`` and the certificate attributes.
    ``sale_dates`` provides each sale's dateoftransfer. ``outcome`` names the deciding step.

    A single hash aggregate over primitive values resolves every sale whose best date rank is not tied. Only the few
    tied sales are joined back to their certificates. All joins use the same key, so the wide aggregate is never shuffled.
    """
    rank_sql = _date_rank_sql(_ORDERED_ATTRIBUTES_SQL)
    # A full id does not fit beside the rank, so compare it in chunks: two ids differ if any of their chunks do.
    ranks_with_id_chunk = (
        f"shiftleft(rank, {_SPARE_BITS}) | (shiftright(certificate_id, {bit_offset}) & {2**_SPARE_BITS - 1})"
        for bit_offset in range(0, 64, _SPARE_BITS)
    )
    dates_tied_sql = " OR ".join(
        _best_rank_is_tied_sql(packed_rank, _SPARE_BITS)
        for packed_rank in ranks_with_id_chunk
    )
    aggregates = [
        "count(*) AS candidates",
        "min(rank) AS best_rank",
        "min(dateoftransfer) AS dateoftransfer",
        *(f"min_by({name}, rank) AS {name}" for name in CERTIFICATE_ATTRIBUTES),
        f"{dates_tied_sql} AS shared_dates",
        f"{dates_tied_sql} OR {_best_rank_is_tied_sql('rank', _GAP_BITS)} AS shared_inspection",
    ]
    ranked = join_on_fingerprint(
        linked_pairs, sale_dates.hint("merge"), SALE_ID
    ).withColumn("rank", F.expr(rank_sql))
    # The barrier lets both consumers of the aggregate reuse its upstream shuffles.
    best_ranked = with_optimizer_barrier(
        ranked.groupBy(*SALE_ID).agg(*map(F.expr, aggregates)), *SALE_ID
    )

    tied_sales = best_ranked.filter(f"shared_dates AND best_rank < {_UNUSABLE}").select(
        *SALE_ID, "dateoftransfer", "best_rank"
    )
    # A plain equality would make the rank a join key, so ``linked_pairs`` could not reuse the first join's shuffle.
    tiebreaks = (
        join_on_fingerprint(
            linked_pairs,
            tied_sales.hint("merge"),
            SALE_ID,
            "left_semi",
            f"{rank_sql} - best_rank = 0",
        )
        .selectExpr(*SALE_ID, f"{_ORDERED_ATTRIBUTES_SQL} AS facts")
        .groupBy(*SALE_ID)
        .agg(F.expr(f"array({', '.join(_FINALIST_AGGREGATES)}) AS finalists"))
        .selectExpr(*SALE_ID, f"{_SIZE_TIEBREAK_SQL} AS by_size")
    )
    best_ranked = best_ranked.withColumn("nearest", F.expr(_ORDERED_ATTRIBUTES_SQL))
    return _resolve_winner(
        join_on_fingerprint(best_ranked, tiebreaks.hint("merge"), SALE_ID, "left"),
        SALE_ID,
    )


def choose_from_links(
    sales: DataFrame, links: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Choose a certificate for each linked sale, joining the remaining sale columns back only afterwards."""
    fingerprint_exprs = fingerprint(["string(transaction_uid)"], SALE_ID)
    sales = sales.selectExpr(*fingerprint_exprs, "*")
    links = links.selectExpr(*fingerprint_exprs, "certificate_id")
    attributes = certificates.select(*CERTIFICATE_ATTRIBUTES).withColumnRenamed(
        "certificate_id", "_id"
    )
    linked_pairs = links.join(attributes, F.expr("certificate_id <=> _id")).drop("_id")
    chosen = choose_certificates(linked_pairs, sales.select(*SALE_ID, "dateoftransfer"))
    return join_on_fingerprint(sales, chosen, SALE_ID).drop(*SALE_ID)


def choose_from_groups(
    sales: DataFrame,
    group_matches: DataFrame,
    group_members: DataFrame,
    certificates: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Choose a certificate for each sale from its matched certificate groups, without building pairs.

    A sale matches at most one group per rule. Groups may overlap, so the candidate count is only known to be one or
    several, and is dropped. All four tables must have the ``block`` of their postcode, and are joined within it.
    """
    lookup_key = {"place": F.xxhash64(*group_keys)}
    sale_keys = [*_SALE_KEY_COLUMNS, "block"]
    enriched_members = group_members.join(
        certificates.select(*CERTIFICATE_ATTRIBUTES, "block").hint("merge"),
        ["certificate_id", "block"],
    )
    pages = build_timelines(
        enriched_members.withColumns(lookup_key), group_keys, timeline.PLACE_IN_BLOCK
    )
    dated_matches = lookup_in_block(
        group_matches.select(*sale_keys, *group_keys),
        sales.select(*sale_keys, "dateoftransfer"),
        _SALE_KEY_COLUMNS,
    )
    matched = timeline.as_of_join(
        dated_matches.withColumns(lookup_key),
        pages,
        all_of(f"entry.{name} = {name}" for name in group_keys),
    )
    matched = matched.groupBy(*sale_keys).agg(
        F.flatten(F.collect_list("met")).alias("met")
    )
    candidate_count_sql = "if(size(array_distinct(met.facts.certificate_id)) = 1, array_max(met.same_address), 2)"
    return choose_from_timeline_entries(
        sales.join(matched.hint("merge"), sale_keys), candidate_count_sql
    ).drop("candidates")


def build_timelines(
    certificates: DataFrame,
    address_keys: Sequence[str],
    partition_keys: Sequence[str] = timeline.PLACE,
) -> DataFrame:
    """Build paginated timelines of the certificates that can win or tie at each address, per ``partition_keys``.

    Each entry holds the range of sale dates it covers, the certificate attributes (``facts``) and three nested counts:
    certificates with the ``same_address``, of those the ones with the ``same_inspection`` date, and of those the ones
    with the ``same_lodgement`` date. Certificates with equal dates are pre-aggregated to their finalists, so window and
    output sizes are bounded by the number of distinct dates, however many certificates an address has.
    """
    finalists_sql = f"if(count(*) = 1, array({_FINALIST_AGGREGATES[0]}), array_distinct(array({', '.join(_FINALIST_AGGREGATES)})))"
    date_groups = (
        certificates.selectExpr(
            *partition_keys,
            *address_keys,
            f"if({IS_USABLE_SQL}, unix_date(inspectiondate), NULL) AS inspected",
            f"if({IS_USABLE_SQL}, bigint(unix_date(lodgementdate)), NULL) AS lodged",
            f"{_ORDERED_ATTRIBUTES_SQL} AS facts",
        )
        .groupBy(*partition_keys, *address_keys, "inspected", "lodged")
        .agg(
            F.count("*").alias("same_lodgement"),
            F.expr(f"{finalists_sql} AS finalists"),
        )
    )
    # The three windows require the same ordering, so they share one shuffle and one sort.
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    partition_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(address_keys)}, inspected, lodged"
    address_window = f"PARTITION BY {', '.join([*partition_keys, *address_keys])} ORDER BY inspected, lodged"
    inspection_window = f"PARTITION BY {', '.join([*partition_keys, *address_keys])}, inspected ORDER BY lodged"
    next_inspection_sql = (
        f"last(next_inspected) OVER ({inspection_window} {unbounded_frame})"
    )
    entries = (
        date_groups.selectExpr(
            "*", f"count(*) OVER ({partition_window} {unbounded_frame}) AS filings"
        )
        .selectExpr(
            "*",
            f"sum(same_lodgement) OVER ({address_window} {unbounded_frame}) AS same_address",
            f"min(inspected) OVER ({address_window} {unbounded_frame}) AS first_inspected",
            f"lead(inspected) OVER ({address_window}) AS next_inspected",
        )
        .selectExpr(
            "*",
            f"sum(same_lodgement) OVER ({inspection_window} {unbounded_frame}) AS same_inspection",
            f"greatest(nullif(inspected, first_inspected), {nearest_from_sql('lodged', inspection_window)}) AS first_day",
            f"least({next_inspection_sql} - 1, {nearest_until_sql('lodged', inspection_window)}) AS last_day",
        )
        .filter(
            "(inspected IS NOT NULL OR first_inspected IS NULL) AND coalesce(first_day <= last_day, true)"
        )
        .withColumn("facts", F.explode_outer("finalists"))
        .drop("inspected", "lodged", "first_inspected", "next_inspected", "finalists")
    )
    return timeline.paginate_entries(entries, "filings", partition_keys)


def choose_from_timeline_entries(
    sales: DataFrame, candidate_count_sql: str
) -> DataFrame:
    """Choose a certificate from the timeline entries in each sale's ``met`` array, keeping all other columns.

    ``candidate_count_sql`` computes the number of certificates that those entries represent.
    """
    passthrough_columns = sales.drop("met").columns
    rank_sql = _date_rank_sql("entry.facts")

    def is_tied_sql(low_bits: int, count_field: str) -> str:
        has_same_rank = (
            f"shiftright({rank_sql}, {low_bits}) = shiftright(best.rank, {low_bits})"
        )
        has_other_certificate = f"entry.{count_field} > 1 OR entry.facts.certificate_id <> best.facts.certificate_id"
        return f"if(best IS NULL, met[0].{count_field} > 1, exists(met, entry -> {has_same_rank} AND ({has_other_certificate})))"

    # Most sales match a single entry and skip ranking entirely.
    best_sql = f"if(size(met) > 1, array_min(transform(met, entry -> struct({rank_sql} AS rank, entry.facts AS facts))), NULL)"
    finalists_sql = (
        f"if(best IS NULL, met, filter(met, entry -> {rank_sql} = best.rank)).facts"
    )
    tiebreak_sql = (
        f"transform(array({finalists_sql}), finalists -> {_SIZE_TIEBREAK_SQL})[0]"
    )
    best_ranked = sales.selectExpr("*", f"{best_sql} AS best").selectExpr(
        *passthrough_columns,
        f"{candidate_count_sql} AS candidates",
        "coalesce(best.facts, met[0].facts) AS nearest",
        f"{is_tied_sql(_GAP_BITS, 'same_inspection')} AS shared_inspection",
        f"if({is_tied_sql(0, 'same_lodgement')}, {tiebreak_sql}, NULL) AS by_size",
    )
    return _resolve_winner(best_ranked, passthrough_columns)


def _resolve_winner(sales: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Apply the selection steps in order. ``nearest`` has the best date rank; ``by_size`` is null unless it is tied."""
    outcome_sql = f"""CASE WHEN candidates = 1 THEN 'single'
                       WHEN NOT {_is_usable_sql('nearest')} THEN 'unusable'
                       WHEN NOT shared_inspection THEN 'inspection'
                       WHEN nearest.lodgementdate IS NULL THEN 'no_lodgement'
                       ELSE coalesce(by_size.outcome, 'lodgement') END"""
    winner_sql = f"if({outcome_sql} IN ('unusable', 'no_lodgement'), NULL, coalesce(by_size.winner, nearest))"
    # Exploding a one-element array stops downstream filters from inlining the expression for every column they read.
    chosen = sales.selectExpr("*", f"explode(array({winner_sql})) AS winner")
    return chosen.selectExpr(
        *passthrough_columns,
        *(f"winner.{name}" for name in CERTIFICATE_ATTRIBUTES),
        "candidates",
        f"{outcome_sql} AS outcome",
    )
