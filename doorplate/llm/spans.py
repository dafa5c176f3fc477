"""Text spans, stored as arrays of ``kind``, ``start`` and ``end``. Offsets are 0-based code points, end-exclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.llm.corpus import with_text

MASK = "[REDACTED]"


def mask_spans(df: DataFrame, mask: str) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing each text region covered by ``spans`` with ``mask``.

    Spans may overlap or be adjacent. Starts and ends are sorted independently, and the text between each end and the
    next start is retained. Rows without spans are returned unchanged. Runtime is linear in the text length.
    """
    has_spans = F.size("spans") > 0
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array("spans.end"), 0).alias("first"),
        F.array_append(F.sort_array("spans.start"), F.length("row.text")).alias("stop"),
    )
    df = df.withColumns(
        {"gaps": gaps, "chars": F.when(has_spans, F.split("row.text", ""))}
    )
    retained_gaps = (
        "filter(gaps, (gap, i) -> gap.first < gap.stop OR i IN (0, size(gaps) - 1))"
    )
    gap_text = (
        "array_join(transform(sequence(gap.first, gap.stop - 1), i -> chars[i]), '')"
    )
    masked_text = F.array_join(
        F.expr(
            f"transform({retained_gaps}, gap -> if(gap.first < gap.stop, {gap_text}, ''))"
        ),
        mask,
    )
    masked_df = df.select(
        "row", F.when(F.col("chars").isNotNull(), masked_text).alias("masked")
    )
    masked_row = with_text(
        F.col("row"), F.col("masked"), df.schema["row"].dataType.names
    )
    row = F.when(F.col("masked").isNull(), F.col("row")).otherwise(masked_row)
    return masked_df.select(F.inline(F.array(row)))
