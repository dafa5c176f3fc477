"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Each line is represented by its set of 8-character shingles, measured in UTF-16 code units so that a shingle can be
sliced by offset without scanning the line; a shorter line is a single shingle. MinHash LSH generates candidate pairs,
which are verified on their full shingle sets and merged into connected components with union-find. Only the first line
of each component is kept, ordered by document id (nulls last) and then line number. Lines and shingles are compared by
64-bit hash.

Blank lines are always kept, and null text stays null. Rows with the same ``doc_id`` and text are treated as one
document and get the same result. Each input row produces one output row, and other columns are ignored. Texts are never
truncated, the similarity threshold is inclusive, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.llm.buckets import Shingling, similar_components
from doorplate.llm.corpus import (
    WORD_PATTERN,
    SizedFrame,
    doc_id,
    row_key,
    materialize_with_count,
    row_struct,
    text_or_empty,
    with_text,
)
from doorplate.operators.joins import lookup

_LINE_POSITION_COLUMNS = ("owner", "row_key", "line_no")
_SHINGLES_PER_ROW = 32
_PERMUTATIONS_PER_HASH = 32


@dataclass(frozen=True)
class LineDedupSettings:
    """MinHash LSH settings. The defaults give about 99% recall for pairs at the threshold, for any line length."""

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    rows: int = 4

    def with_bands(self, lines: DataFrame) -> DataFrame:
        """Return one row per distinct ``node`` with its LSH band keys (``bands``) and occurrence count (``times``)."""
        return _with_band_keys(lines, self)

    def shingling(self) -> Shingling:
        return _make_shingling(self.shingle_chars)


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``removed_lines`` (zero-based line numbers) for each row."""
    return _strip_duplicate_lines(
        docs, F.struct(doc_id(), F.col("text").cast("string").alias("text")), settings
    ).select("row.doc_id", "text", "removed_lines")


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from ``docs``, preserving all columns. Drop rows that become blank as a result."""
    deduped = _strip_duplicate_lines(docs, row_struct(), settings)
    is_unchanged = F.size("removed_lines") == 0
    row = F.when(is_unchanged, F.col("row")).otherwise(
        with_text(F.col("row"), F.col("text"), docs.columns)
    )
    return deduped.select(
        F.inline(F.when(is_unchanged | F.col("text").rlike(WORD_PATTERN), F.array(row)))
    )


def _find_duplicate_lines(docs: DataFrame, settings: LineDedupSettings) -> SizedFrame:
    """Find every line that is not the first in its component.

    Returns bitmaps per ``row_key``: ``bits`` flags the duplicates among the 64 lines beginning at ``start``.
    """
    doc_sort_key = F.coalesce(doc_id(), F.lit(2**63 - 1)).alias("owner")
    # Pass the keys through a generator so that Spark computes them once per document instead of once per line.
    keyed_docs = docs.select(
        F.inline(F.array(F.struct(doc_sort_key, row_key(), text_or_empty())))
    )
    lines = _explode_lines(keyed_docs)
    signatures, node_count = materialize_with_count(settings.with_bands(lines))

    def get_node_texts(nodes: SizedFrame) -> DataFrame:
        return nodes.matching(
            lines.selectExpr("node", "line AS text"), "node"
        ).distinct()

    memberships = signatures.select("node", F.explode("bands").alias("bucket"))
    forest = similar_components(
        memberships, get_node_texts, settings.shingling(), settings.threshold
    )
    duplicate_nodes = signatures.filter("times > 1").selectExpr("node", "node AS root")
    if forest is not None:
        similar_nodes = forest.rows.selectExpr(
            "explode(array(node, root)) AS node", "root"
        )
        duplicate_nodes = (
            duplicate_nodes.unionByName(similar_nodes)
            .groupBy("node")
            .agg(F.min("root").alias("root"))
        )
    occurrences, occurrence_count = materialize_with_count(
        materialize_with_count(duplicate_nodes, node_count).matching(
            lines.drop("line"), "node"
        )
    )
    first_occurrences = occurrences.groupBy("root").agg(
        F.min(F.struct(*_LINE_POSITION_COLUMNS)).alias("first")
    )
    duplicates = lookup(occurrences, first_occurrences, ["root"], "inner").filter(
        F.struct(*_LINE_POSITION_COLUMNS) > F.col("first")
    )
    line_blocks = duplicates.groupBy(
        "row_key", F.expr("line_no - line_no % 64 AS start")
    )
    return materialize_with_count(
        line_blocks.agg(F.expr("bit_or(shiftleft(1L, line_no % 64)) AS bits")),
        occurrence_count,
    )


def _strip_duplicate_lines(
    docs: DataFrame, row: Column, settings: LineDedupSettings
) -> DataFrame:
    duplicates = _find_duplicate_lines(docs, settings)
    line_numbers = F.expr(
        "filter(sequence(start, start + length(bin(bits)) - 1), n -> bit_get(bits, n - start) = 1)"
    )
    removed_lines = duplicates.rows.groupBy("row_key").agg(
        F.flatten(F.collect_list(line_numbers)).alias("removed")
    )
    # Shuffle only the documents that may lose a line, and use a hash join to avoid sorting or spilling them.
    affected, unaffected = duplicates.sifting(
        docs.select(row_key(), row.alias("row")), "row_key"
    )
    joined = lookup(
        affected, removed_lines.hint("shuffle_hash"), ["row_key"]
    ).unionByName(unaffected, allowMissingColumns=True)
    remaining_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return joined.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    ).select(
        "row",
        F.coalesce(F.array_join(F.expr(remaining_lines_expr), "\n"), "row.text").alias(
            "text"
        ),
        F.coalesce(F.sort_array("removed"), F.array()).alias("removed_lines"),
    )


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position and its hash as ``node``."""
    lines = keyed_docs.select(
        "owner", "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Trimming scans the whole line, so short-circuit on the first character, which is almost always sufficient.
    has_word = (F.col("line") >= "!") | (F.btrim("line", F.lit(" \t\v\f\r")) != "")
    return lines.filter(has_word).withColumn("node", F.xxhash64("line"))


def _with_band_keys(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return one row per ``node`` with its LSH band keys (``bands``) and occurrence count (``times``).

    Each line is exploded into strides of a few shingles, which are aggregated into running minima in the same codegen
    loop, so only signatures are shuffled. Each permutation orders shingles by their hash shifted by a different number
    of bits. Shifts within a band are far apart, so its rows select shingles independently even for short lines.

    Each stride starts from the minima of the line's first shingles (``opening``). Few later shingles hash lower, so the
    CPU's branch predictor gets almost every comparison right.
    """
    width = 2 * settings.shingle_chars
    stride_bytes = 2 * _SHINGLES_PER_ROW
    # Lines are never null; making the column non-nullable removes null checks from the generated code.
    encoded = lines.selectExpr(
        "inline(array(struct(node, coalesce(encode(line, 'UTF-16BE'), X'') AS units)))"
    )
    initialized = _with_initial_minima(
        _with_last_offset(encoded, width), width, settings.bands * settings.rows
    )
    starts_expr = f"sequence({stride_bytes + 1}, greatest(last, {stride_bytes + 1}), {stride_bytes})"
    # Shift the last stride back so that it is full. Lines shorter than one stride repeat their first shingle instead.
    strides = initialized.withColumn(
        "at", F.expr(f"explode({starts_expr})")
    ).selectExpr(
        "node",
        "opening",
        f"at = {stride_bytes + 1} AS is_first",
        f"substring(units, greatest(least(at, last - {stride_bytes - 2}), 1), {stride_bytes - 2 + width}) AS stride",
        f"if(last < {stride_bytes - 1}, 1, -1) AS mask",
    )
    shingles = {
        f"shingle_{offset}": F.expr(f"substring(stride, {offset} & mask, {width})")
        for offset in range(1, stride_bytes, 2)
    }
    permutations = _permutation_exprs(
        [f"xxhash64({name})" for name in shingles], settings.bands * settings.rows
    )
    minima = [
        F.expr(f"min(least(opening[{i}], {values}))")
        for i, values in enumerate(permutations)
    ]
    band_keys = [
        F.xxhash64(F.lit(band), *minima[band :: settings.bands])
        for band in range(settings.bands)
    ]
    grouped = strides.withColumns(shingles).groupBy("node")
    return grouped.agg(
        F.array(*band_keys).alias("bands"), F.count_if("is_first").alias("times")
    )


def _with_initial_minima(encoded: DataFrame, width: int, count: int) -> DataFrame:
    """Add ``opening``, the minimum hash of the first stride of shingles under each of ``count`` permutations."""
    hashes = {
        f"hash_{offset}": F.expr(
            f"xxhash64(substring(units, if({offset} < last, {offset}, last), {width}))"
        )
        for offset in range(1, 2 * _SHINGLES_PER_ROW, 2)
    }
    # Repeat each expression so that subexpression elimination evaluates it once, in its own generated method.
    # A single method containing all of them would be too large to compile.
    minima = (
        F.expr(f"least({values}) | least({values})")
        for values in _permutation_exprs(list(hashes), count)
    )
    return encoded.withColumns(hashes).select(
        *encoded.columns, F.array(*minima).alias("opening")
    )


def _explode_strides(encoded: DataFrame, width: int) -> DataFrame:
    """Return one row per stride of ``units``, with the byte offsets of the stride (``at``) and final shingle (``last``)."""
    return _with_last_offset(encoded, width).withColumn(
        "at", F.expr(f"explode(sequence(1, last, {2 * _SHINGLES_PER_ROW}))")
    )


def _with_last_offset(encoded: DataFrame, width: int) -> DataFrame:
    return encoded.withColumn(
        "last", F.expr(f"greatest(length(units) - {width - 1}, 1)")
    )


def _permutation_exprs(hashes: list[str], count: int) -> list[str]:
    """Return a SQL argument list of the permuted ``hashes`` for each of ``count`` permutations."""
    return [
        ", ".join(_permuted_hash_expr(hashed, number) for hashed in hashes)
        for number in range(count)
    ]


def _permuted_hash_expr(hashed: str, number: int) -> str:
    """Return SQL that left-shifts the hash for permutation ``number``, rehashing first if it would lose half its bits."""
    seed, shift = divmod(number, _PERMUTATIONS_PER_HASH)
    return f"shiftleft({f'xxhash64({hashed}, {seed})' if seed else hashed}, {shift})"


def _make_shingling(shingle_chars: int) -> Shingling:
    width = 2 * shingle_chars

    def hash_shingles(line: Column) -> Column:
        def hash_encoded_line(encoded_line: Column) -> Column:
            starts = F.sequence(
                F.lit(1),
                F.greatest(F.length(encoded_line) - (width - 1), F.lit(1)),
                F.lit(2),
            )
            return F.transform(
                starts,
                lambda offset: F.xxhash64(F.substring(encoded_line, offset, width)),
            )

        # Bind the encoded line to a lambda variable to avoid re-encoding it for every shingle.
        return F.transform(F.array(F.encode(line, "UTF-16BE")), hash_encoded_line)[0]

    return Shingling(
        hash_shingles, of_pairs=partial(_compute_pair_shingles, width=width)
    )


def _compute_pair_shingles(pairs: DataFrame, width: int) -> DataFrame:
    """Return the shingle hashes of both lines in each pair.

    Hashing runs one stride at a time so that it can use codegen, since higher-order functions are interpreted. Strides
    are sorted before hashing so that the hashes can be aggregated as soon as they are computed.
    """
    side_exprs = (
        f"struct({side == 'a'} AS is_a, encode(text_{side}, 'UTF-16BE') AS units)"
        for side in "ab"
    )
    strides = _explode_strides(
        pairs.selectExpr("a", "b", f"inline(array({', '.join(side_exprs)}))"), width
    )
    chunks = strides.selectExpr(
        "a",
        "b",
        "is_a",
        f"substring(units, at, {2 * _SHINGLES_PER_ROW - 2 + width}) AS units",
    )
    hashes = (
        f"xxhash64(substring(units, {2 * i + 1}, {width}))"
        for i in range(_SHINGLES_PER_ROW)
    )
    hashed = _with_last_offset(chunks.sortWithinPartitions("a", "b"), width).withColumn(
        "hashes",
        F.expr(f"slice(array({', '.join(hashes)}), 1, shiftright(last + 1, 1))"),
    )
    return hashed.groupBy("a", "b").agg(
        F.expr("flatten(collect_list(hashes) FILTER (WHERE is_a)) AS of_a"),
        F.expr("flatten(collect_list(hashes) FILTER (WHERE NOT is_a)) AS of_b"),
    )
