"""Test helpers for building small corpora and checking results. All texts are synthetic."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa

from doorplate.session import tuned

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "node",
    "root",
    "spans",
    "kept",
    "score",
    "words",
    "length",
    "ids",
    "rank",
    "_hash",
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "de": "sch ein ung ge be ich ach keit ü ö ß ver zu".split(),
    "fr": "eau ou ai é è que tre ment oi eux ç elle".split(),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, edits):
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_record(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_records(texts, start_id=0, **fields):
    return [
        make_record(doc_id, text, **fields)
        for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_records():
    """Return records covering nulls, texts with no words, unusual characters, long text, and duplicate rows and ids."""
    return [
        make_record(9001, None),
        make_record(9002, ""),
        make_record(9003, " \t\n\r\x0b\x0c\n"),
        make_record(9004, "42 ... !!", lang=None, source=None),
        make_record(None, generate_text("no id", 70)),
        make_record(
            9005,
            "Ünï 😀\xa0çödé\x00 e\u0301 İstanbul ΟΔΟΣ 漢字。\x1c\r\nit's  <|endoftext|> <|ENDOFTEXT|>",
        ),
        make_record(
            9006, "\n".join(generate_text(("long", line), 500) for line in range(40))
        ),
        make_record(9007, generate_text("twice", 60)),
        make_record(9007, generate_text("twice", 60)),
        make_record(9008, generate_text("one id", 60)),
        make_record(9008, generate_text("two texts", 60)),
    ]


def make_documents_df(spark, records):
    """Build a DataFrame from the records, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    table = pa.Table.from_pylist(list(records), SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([f"my {name}"] * len(table), pa.string())
        )
    return spark.createDataFrame(table)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df, *columns):
    table = df.select(*columns or ["*"]).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def expected_document_rows(records):
    """Return the sorted rows that ``make_documents_df`` produces for the records."""
    return sort_rows(
        [*row.values(), *(f"my {name}" for name in CONFLICTING_COLUMNS)]
        for row in records
    )


def brute_force_component_roots(num_nodes, is_linked):
    """Return the smallest node in each node's connected component, found by checking every pair."""
    roots = list(range(num_nodes))
    for a in range(num_nodes):
        for b in range(a):
            if roots[a] != roots[b] and is_linked(a, b):
                low, high = sorted((roots[a], roots[b]))
                roots = [low if root == high else root for root in roots]
    return roots


def min_component_ids(ids, roots):
    """Return the smallest non-null id in each node's connected component."""
    return [
        min(
            (i for i, other in zip(ids, roots) if other == root and i is not None),
            default=None,
        )
        for root in roots
    ]


def run_reference_sql(sql, records, **other_tables):
    """Run a DuckDB query with the records registered as the ``documents`` table and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, table in {
            "documents": pa.Table.from_pylist(list(records), SCHEMA),
            **other_tables,
        }.items():
            connection.register(name, table)
        return sort_rows(connection.sql(sql).fetchall())


def max_codegen_method_size(df):
    """Return the size in bytes of the largest generated method for ``df``. The JIT skips methods over 8,000 bytes."""
    with tuned(
        df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ), redirect_stdout(StringIO()) as output:
        df.select("*").explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())))
