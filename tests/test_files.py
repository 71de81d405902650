"""Tests for CSV exports and deliveries. The CSV data is synthetic, and some is deliberately malformed."""

import csv
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id, when

from starsift import schemas
from starsift.jobs import ingest
from starsift.operators.deliveries import FIELDS, parse_lines
from starsift.session import settings
from starsift.sources import review_csv
from starsift.sources.review_csv import (
    HEADER,
    read_delivery,
    read_review_csv,
    scan_review_csv,
    write_review_csv,
)
from starsift.sources.tables import open_table
from tests import awkward
from tests.helpers import make_df, get_physical_plan, records, to_sorted_tuples

SPECIAL_CHARS = [
    '"',
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "a",
    "é",
    "🍵",
    "\x00",
    "\u2028",
]


def _random_reviews(count: int, alphabet: list[str]) -> list[tuple]:
    rng = random.Random(5)

    def random_field() -> str | None:
        return "".join(rng.choices(alphabet, k=rng.randrange(6))) or None

    return [(n, *(random_field() for _ in range(9))) for n in range(count)]


def _make_lines_df(spark, lines):
    return make_df(
        spark,
        [(n, "delivery.csv", line) for n, line in enumerate(lines)],
        schemas.REVIEW_LINES,
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    reviews = _random_reviews(3000, SPECIAL_CHARS)
    write_review_csv(
        make_df(spark, reviews, schemas.REVIEWS).repartition(3), str(tmp_path)
    )
    assert to_sorted_tuples(read_review_csv(spark, str(tmp_path))) == reviews


def test_export_writes_standard_csv_with_header_per_file(spark, tmp_path):
    reviews = _random_reviews(1000, SPECIAL_CHARS)
    write_review_csv(
        make_df(spark, reviews, schemas.REVIEWS).repartition(3), str(tmp_path)
    )
    actual = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == list(HEADER)
        actual += [
            (int(review_id), *(field or None for field in fields))
            for review_id, *fields in rows
        ]
    assert sorted(actual, key=lambda row: row[0]) == reviews


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_external_csv_columns_are_resolved_by_name(spark, tmp_path, line_end, encoding):
    with (tmp_path / "export.csv").open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [
                ["Id", "Time", "Extra", "Text", "ProductId", "Score"],
                ["7", "1", "x", 'two\nlines, "quoted"', "P", "5"],
                ["8", "2", "y", "plain", "Q", "1"],
            ]
        )
    actual = read_review_csv(spark, str(tmp_path)).select(
        "review_id", "score", "review_text", "summary"
    )
    assert to_sorted_tuples(actual) == [
        (7, "5", 'two\nlines, "quoted"', None),
        (8, "1", "plain", None),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_files_with_different_column_orders_and_line_endings(
    spark, tmp_path, multi_line
):
    (tmp_path / "a [1].csv").write_bytes(
        b'Id,ProductId,Score,Time,Text\n1,P,5,10,"good, ""very"""\n'
    )
    (tmp_path / "b %20.csv").write_bytes(
        b"Text,Time,Score,ProductId,Id\r\nbad,20,1,Q,2\r\n\r\n"
    )
    (tmp_path / "c.csv").write_bytes(b"Id,ProductId,Score,Time,Text\r\n3,R,3,30,fine")
    (tmp_path / "empty.csv").touch()
    actual = read_review_csv(spark, str(tmp_path), multi_line).select(
        "review_id", "product_id", "score", "review_text"
    )
    assert to_sorted_tuples(actual) == [
        (1, "P", "5", 'good, "very"'),
        (2, "Q", "1", "bad"),
        (3, "R", "3", "fine"),
    ]


@pytest.mark.parametrize(
    "broken",
    [
        ['900,P,5,1,"unclosed'],
        ['900,P,5,1,"unclosed', '901,P,5,1,"again'],
        ["900,P,5", "901,P,5,1,too,long"],
        ['900,P,5,1,"a"b'],
    ],
    ids=["unclosed quote", "two of them", "field counts", "stray quote"],
)
def test_malformed_records_are_quarantined_or_raise(spark, tmp_path, broken):
    texts = [f"line\n{n}" if n % 100 == 50 else f"text {n}" for n in range(300)]
    lines = [
        f'{n},P,5,1,"{text}"' if n % 50 == 0 else f"{n},P,5,1,{text}"
        for n, text in enumerate(texts)
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["Id,ProductId,Score,Time,Text", *lines[:10], *broken, *lines[10:]])
    )

    reviews = read_review_csv(
        spark, f"{tmp_path}/export.csv", quarantine_path=f"{tmp_path}/quarantine"
    )
    assert to_sorted_tuples(reviews.select("review_id", "review_text")) == list(
        enumerate(texts)
    )
    assert [
        line.strip()
        for (line,) in to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine").select("malformed")
        )
    ] == broken
    with pytest.raises(Exception, match="malformed record in export.csv: 900"):
        read_review_csv(spark, f"{tmp_path}/export.csv").select("review_id").collect()


def test_parallel_scan_of_malformed_file_matches_sequential_parse(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    fragments = [
        '1,P,5,1,"open',
        'shut"',
        "",
        "plain",
        'a ""b"", c',
        '",P,5,1,"',
        "2,P,5,1,fine",
        '3,P,5,"a"b',
        'x"\r',
    ]
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    record_or_line = re.compile(
        rf"((?:{field_pattern},){{4}}{field_pattern}\r?)\n|([^\n]*)\n"
    )
    expected = Counter()
    for name in ("a.csv", "b.csv"):
        body = "\n".join(
            ['shut"', *rng.choices(fragments, k=1500), '1,P,5,1,"open', ""]
        )
        (tmp_path / name).write_bytes(f"Id,ProductId,Score,Time,Text\n{body}".encode())
        for record, line in record_or_line.findall(body):
            if record:
                [values] = csv.reader([record.removesuffix("\r")])
                expected[name, None, values[4] or None] += 1
            elif line:
                expected[name, line.removesuffix("\r"), None] += 1

    monkeypatch.setattr(review_csv, "_BLOCK_LINES", 7, raising=False)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        scanned = scan_review_csv(spark, str(tmp_path))
        text = when(isnull("malformed"), col("review_text"))
        actual = scanned.select(
            "file_name", "malformed", text, spark_partition_id()
        ).collect()
    assert Counter(row[:3] for row in actual) == expected
    assert len({row[3] for row in actual if row[0] == "a.csv"}) > 1


@pytest.mark.parametrize(
    ("line_end", "breaks"), [("\n", True), ("\r\n", True), ("\r\n", False)]
)
def test_large_valid_file_is_read_in_parallel_without_sort(
    spark, tmp_path, line_end, breaks
):
    reviews = _random_reviews(
        3000, [char for char in SPECIAL_CHARS if breaks or "\n" not in char]
    )
    if breaks:
        reviews[1500] = (
            *reviews[1500][:-1],
            '7,P,U,N,0,0,5,1,S,"a field may quote whole records"\n\n' * 900,
        )
    with (tmp_path / "export.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([HEADER, *reviews])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        actual = read_review_csv(spark, str(tmp_path)).withColumn(
            "task", spark_partition_id()
        )
        rows = to_sorted_tuples(actual)
    assert [row[:-1] for row in rows] == reviews
    assert len({row[-1] for row in rows}) > 10 and "Sort " not in get_physical_plan(
        actual
    )


def test_byte_ranges_are_stable_when_cluster_is_resized(spark, tmp_path):
    reviews = _random_reviews(3000, SPECIAL_CHARS)
    write_review_csv(
        make_df(spark, reviews, schemas.REVIEWS).coalesce(1), str(tmp_path)
    )
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.maxPartitionBytes": "20000",
        },
    ):
        actual = read_review_csv(spark, str(tmp_path))
    assert (
        "MapInArrow" in get_physical_plan(actual)
        and to_sorted_tuples(actual) == reviews
    )


def test_missing_review_ids_are_generated_deterministically(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "ProductId,Score,Time,Text\nP,5,1,good\nP,1,1,bad\n"
    )
    first_read = to_sorted_tuples(read_review_csv(spark, str(tmp_path)))
    assert len({row[0] for row in first_read}) == 2
    assert (
        to_sorted_tuples(read_review_csv(spark, str(tmp_path), multi_line=False))
        == first_read
    )


def test_rejects_file_missing_required_column_or_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Id,ProductId,Time,Text\n1,P,1,good\n")
    with pytest.raises(ValueError, match="Score"):
        read_review_csv(spark, str(tmp_path))
    (tmp_path / "export.csv").write_text("1,P,5,1,no header\n")
    with pytest.raises(ValueError, match="no header"):
        read_review_csv(spark, str(tmp_path))


def test_parse_lines_round_trips_quoted_fields(spark):
    def quote_field(field: str | None) -> str:
        field = field or ""
        return '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field

    reviews = [
        (str(review_id), *fields)
        for review_id, *fields in _random_reviews(2000, SPECIAL_CHARS)
    ]
    parsed = parse_lines(
        _make_lines_df(
            spark, [",".join(map(quote_field, review)) for review in reviews]
        )
    )
    assert [
        row[1:] for row in to_sorted_tuples(parsed.select("line_id", *FIELDS))
    ] == reviews


def test_delivery_is_numbered_by_file_and_line_across_splits(spark, tmp_path):
    expected = []
    for name in ("a.csv", "b.csv"):
        lines = [f"{name} line {n}" if n % 50 else "" for n in range(1, 3000)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected += [(name, line) for line in lines]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        actual = to_sorted_tuples(read_delivery(spark, str(tmp_path)))
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]


def test_ingest_stores_valid_records_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    lines = open_table(spark, awkward_dir, "review_lines")
    parsed = ingest.ingest_delivery(
        lines, f"{tmp_path}/records", f"{tmp_path}/quarantine"
    )
    stored = spark.read.parquet(f"{tmp_path}/records")
    assert {dtype for _, dtype in stored.dtypes} == {"string"}
    assert to_sorted_tuples(stored) == to_sorted_tuples(
        parsed.where("status = 'ok'").select(*FIELDS)
    )
    malformed_ids = {
        row["line_id"] for row in records(parsed) if row["status"] == "malformed"
    }
    malformed_lines = [
        line for line in awkward.TABLES["review_lines"] if line[0] in malformed_ids
    ]
    assert (
        malformed_lines
        and to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/quarantine").drop("delivery")
        )
        == malformed_lines
    )


def test_merge_delivery_upserts_reviews_idempotently(spark, tmp_path):
    reviews_path = f"{tmp_path}/reviews"
    quarantine_path = f"{tmp_path}/quarantine"
    existing_rows = [
        (n, "P", "U", "N", "0", "0", "5", "1", "S", "stored") for n in (1, 2, 5_000_000)
    ]
    ingest.load_reviews(make_df(spark, existing_rows, schemas.REVIEWS), reviews_path)

    def merge(*lines):
        merged = ingest.merge_delivery(
            _make_lines_df(spark, lines), reviews_path, quarantine_path
        )
        return to_sorted_tuples(merged.select("review_id", "review_text", "origin"))

    first_delivery = [
        "3,P,U,N,0,0,5,1,S,new",
        "1,P,U,N,0,0,5,1,S,edit",
        "3,P,U,N,0,0,5,1,S,",
        "x,P,U,N,0,0,5,1,S,T",
        "4,P",
        "",
    ]
    expected = [
        (1, "edit", "updated"),
        (2, "stored", "kept"),
        (3, None, "inserted"),
        (5_000_000, "stored", "kept"),
    ]
    assert merge(*first_delivery) == expected
    assert to_sorted_tuples(
        spark.read.parquet(quarantine_path).select("line_id", "reason")
    ) == [(3, "bad_id"), (4, "malformed")]
    assert [row[:2] for row in merge(*first_delivery)] == [row[:2] for row in expected]
    assert merge("3,P,U,N,0,0,5,1,S,later")[:3] == [
        (1, "edit", "kept"),
        (2, "stored", "kept"),
        (3, "later", "updated"),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(quarantine_path).groupBy("delivery").count()
    ) == [(1, 2), (2, 2)]
