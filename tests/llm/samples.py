"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from starsift.llm.tables import TABLE_SCHEMAS
from tests.helpers import make_df, records

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "tag",
    "row",
    "result",
    "spans",
    "start",
    "first",
    "words",
    "N_WORDS",
    "shard",
    "fingerprint",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random synthetic words."""

    def make_word(word_id: int) -> str:
        return "".join("aeikmnorsü"[int(digit)] for digit in str(word_id))

    return " ".join(
        make_word(rng.randrange(vocabulary))
        + ("." if i % 9 == 8 or i == n_words - 1 else "")
        for i in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, empty and very long texts, duplicate rows, and duplicate or null IDs."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 120)
    duplicate_text = generate_text(rng, 90)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r "),
        (8, "one"),
        (9, "Two words"),
        (-3, shared_text),
        (10, f"{generate_text(rng, 30)}\n{shared_text}"),
        (11, duplicate_text),
        (11, duplicate_text),
        (12, generate_text(rng, 70)),
        (12, generate_text(rng, 80)),
        (None, shared_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (2**62, f"{generate_text(rng, 75_000)} {shared_text} ÉCOLE\u00a0🍵 \x00 x"),
    ]


def documents(spark, rows, num_partitions: int = 3):
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with those used by the operators."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result_df, replaced=()) -> None:
    """Assert that column names are unique and that conflicting columns not in ``replaced`` are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]
    assert {
        tuple(row.values())
        for row in records(
            result_df.select(*(f"`{name}`" for name in preserved_columns))
        )
    } == {("mine",) * len(preserved_columns)}


def collect_row_counts(df, *columns) -> Counter:
    """Collect rows into a Counter for order-insensitive comparison, converting lists to tuples."""
    return as_counter(row.values() for row in records(df.select(*columns)))


def as_counter(rows) -> Counter:
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def read_sample_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(data_dir: str, statement: str):
    """Run a statement in DuckDB with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()
