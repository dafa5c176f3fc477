"""Detect and redact secrets in text, linking the parts of each credential.

A usable credential has up to three parts: an identifier, a secret and an endpoint. *Strong* patterns are reported
wherever they match. *Weak* patterns, such as a username or a random-looking string, are common in harmless text and are
reported only near a complementary part: a secret needs an identifier or an endpoint, and vice versa. Parts are linked
by an interval join within their scope, which is a block of text delimited by blank lines.

Every input row produces one output row, and duplicate rows get the same findings. Null text has no findings. Other
columns are not read. Only the offsets of candidates are shuffled, never their values. Texts are never truncated, and
empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.llm.corpus import doc_id, row_key, stored, row_struct, text_or_empty
from doorplate.llm.spans import MASK, mask_spans
from doorplate.operators.joins import lookup

MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost non-overlapping matches of ``pattern`` and validates them with the ``check`` regex.

    ``role`` is identifier, secret or endpoint. ``cues`` is a substring prefilter: texts containing none of them are
    skipped. The prefix of a match that matches ``lead`` is treated as context and excluded from the span.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    cues: Sequence[str] = ("",)
    strong: bool = False
    lead: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9.-]+(?::[0-9]+)?"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=r"""^[^:=]++[:=]\x20*+["']?+.{6}""",
        cues=":=",
        strong=True,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{16,}", cues=("AKIA",), strong=True),
    Detector("hex", "secret", "[0-9a-f]{24,}", strong=True),
    Detector(
        "key",
        "secret",
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "passphrase",
        "secret",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|pin|(?:secret|private)[_ -]?key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        cues=":=",
    ),
    Detector(
        "url_login", "secret", r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", cues=("://",)
    ),
    Detector(
        "account",
        "identifier",
        r"(?i)(?<![a-z])(?:user(?:[_ -]?(?:name|id))?|login|uid|(?:account|client|app|tenant|key)[_ -]?(?:id|name|sid))"
        rf"{_ASSIGNMENT_PATTERN}[A-Za-z0-9@._-]{{2,}}",
        cues=":=",
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint|url){_ASSIGNMENT_PATTERN}(?:[a-z+]++://)?+(?>{_HOST_PATTERN})(?![:@])"
        rf"|(?<![a-z])(?:postgres(?:ql)?|mysql|mongodb|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3)://(?>{_HOST_PATTERN})(?![:@])"
        rf"|https?://(?:api|auth|login|s3)[.-]{_HOST_PATTERN}",
        cues=":=",
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"://[^\s/@]++@{_HOST_PATTERN}",
        cues=("://",),
        lead="^[^@]*+",
    ),
)

_BLANK_LINE_DETECTOR = Detector("blank_line", "scope", r"\n[\x20\t\r]*\n")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row, with spans sorted by start and then in detector order.

    Each span has ``kind``, ``start``, ``end``, ``role``, ``strong`` and ``linked``. A span is linked if its scope
    contains a complementary part at most ``max_distance`` characters away.
    """
    return _with_spans(docs, doc_id(), detectors, max_distance)


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Replace each finding in ``text`` with ``mask``, preserving all rows and columns of ``docs``."""
    return mask_spans(_with_spans(docs, row_struct(), detectors, max_distance), mask)


def _with_spans(
    docs: DataFrame,
    passthrough_col: Column,
    detectors: Sequence[Detector],
    max_distance: int,
) -> DataFrame:
    findings = _with_linked_flag(
        stored(_find_candidate_spans(docs, detectors)), max_distance
    ).filter("strong OR linked")
    span = F.struct("kind", "start", "end", "role", "strong", "linked").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", span)))["span"]
    spans = stored(findings.groupBy("row_key").agg(sorted_spans.alias("spans")))
    joined = lookup(docs.select(row_key(), passthrough_col), spans, ["row_key"])
    return joined.withColumn("spans", F.coalesce("spans", F.array())).drop("row_key")


def _find_candidate_spans(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each valid match with its offsets and ``scope``, excluding weak matches contained in a strong one."""
    all_detectors = [*detectors, _BLANK_LINE_DETECTOR]
    matches = docs.select(row_key(), text_or_empty()).withColumn(
        "found", F.array(*map(_extract_matches, detectors))
    )
    deltas = [
        _match_offset_deltas(rank, detector, F.col("found")[rank])
        for rank, detector in enumerate(detectors)
    ]
    deltas = F.concat(
        *deltas,
        _match_offset_deltas(
            len(detectors), _BLANK_LINE_DETECTOR, _extract_matches(_BLANK_LINE_DETECTOR)
        ),
    )
    deltas = matches.select(
        "row_key", F.inline(F.when(F.size(F.flatten("found")) > 0, deltas))
    ).distinct()

    def get_detector_field(field: str) -> Column:
        return F.lit([getattr(detector, field) for detector in all_detectors])[
            F.col("rank")
        ].alias(field)

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row_key", "rank").orderBy("ordinal")
    )
    spans = deltas.withColumn("end", end.cast("int")).withColumn(
        "start", F.col("end") - F.col("length")
    )
    spans = spans.filter("accepted").select(
        "row_key",
        "rank",
        "start",
        "end",
        *map(get_detector_field, ["kind", "role", "strong"]),
    )
    running_window = Window.partitionBy("row_key").orderBy("start")
    context_cols = {
        "scope": F.count_if(F.col("role") == _BLANK_LINE_DETECTOR.role).over(
            running_window
        ),
        "covered": F.max(F.when(F.col("strong"), F.col("end")).otherwise(0)).over(
            running_window
        )
        >= F.col("end"),
    }
    is_candidate = (F.col("role") != _BLANK_LINE_DETECTOR.role) & (
        F.col("strong") | ~F.col("covered")
    )
    return spans.withColumns(context_cols).filter(is_candidate).drop("covered")


def _extract_matches(detector: Detector) -> Column:
    passes_prefilter = F.array_contains(
        F.array(*(F.col("text").contains(cue) for cue in detector.cues)), True
    )
    return F.when(
        passes_prefilter, F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    ).otherwise(F.array())


def _match_offset_deltas(rank: int, detector: Detector, matches: Column) -> Column:
    """Return the length of each match and of the gap before it. Their cumulative sum is the match's end offset."""
    pairs = F.arrays_zip(
        matches.alias("match"), F.split("text", detector.pattern).alias("gap")
    )

    def to_delta(pair: Column, ordinal: Column) -> Column:
        prefix_length = (
            F.length(F.regexp_extract(pair["match"], detector.lead, 0))
            if detector.lead
            else 0
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            ordinal.alias("ordinal"),
            (F.length(pair["gap"]) + prefix_length).alias("gap"),
            (F.length(pair["match"]) - prefix_length).alias("length"),
            pair["match"].rlike(detector.check).alias("accepted"),
        )

    return F.when(
        F.size(matches) > 0, F.transform(F.slice(pairs, 1, F.size(matches)), to_delta)
    ).otherwise(F.array())


def _with_linked_flag(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Add ``linked``. The interval join is binned by text offset, so only nearby candidates are compared."""
    bin_width = max(max_distance, 64)
    binned = candidates.withColumn(
        "cell",
        F.expr(
            f"explode(sequence(start DIV {bin_width}, (end + {max_distance}) DIV {bin_width}))"
        ),
    )
    others = binned.selectExpr(
        "row_key", "scope", "cell", "struct(role, start, end) AS other"
    )
    is_complementary = "(role = 'secret') <> (other.role = 'secret')"
    is_near = (
        f"greatest(other.start - end, start - other.end) BETWEEN 0 AND {max_distance}"
    )
    linked = lookup(
        binned,
        others,
        ["row_key", "scope", "cell"],
        "left_semi",
        f"{is_complementary} AND {is_near}",
    )
    flagged = candidates.withColumn("linked", F.lit(False)).unionByName(
        linked.drop("cell").withColumn("linked", F.lit(True))
    )
    return flagged.groupBy(*candidates.columns).agg(F.max("linked").alias("linked"))
