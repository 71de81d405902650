"""Small tables of edge-case rows. All data is synthetic, and much of the text, CSV and JSON is
deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift import schemas

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
NAN, INFINITY = float("nan"), float("inf")
START = datetime(2024, 12, 31, 23, 20, tzinfo=timezone.utc)

TEXTS = [
    None,
    "",
    " ",
    "   ",
    "123!",
    "Tasty, FRESH tea!",
    "I don't like it",
    "good.<br />Cheap",
    " a  b  ",
    "rated 5 stars",
    "Café crème",
    "a\xa0b　c​d",
    "a\tb\nc\x0bd\x0ce\rf",
    "x\x1fy\x85z ",
    "İSTANBUL Kettle ẞ ＡＢ",
    "お茶 чай 🍵👍🏽",
    'said "wow", then left',
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    ",",
    "line\r\nbreak\r",
    "\n",
    "#comment",
    "﻿mark",
    "nul\x00byte",
    "null",
    "the The THE also",
    "tea " * 3000,
    "🍪" * 200,
    "Id,ProductId,UserId",
]
SCORES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "5",
    "1",
    None,
    "",
    "5.0",
    " 5",
    "05",
    "0",
    "10",
    "n/a",
    "５",
    "5\n",
]
PRODUCTS = ["HOT"] * 5 + ["hot", " HOT", "", None, "A", "B", "é", "🍵", "～"]
TIMES = [
    "0",
    "86399",
    "1609459199",
    "1609459200",
    "1617235200",
    "1633046400",
    "1609459200",
    "9999999999",
    "0000000007",
    None,
    "",
    " 1609459200",
    "1609459200\n",
    "1609459200000",
    "-5",
    "+5",
    "15.0",
    "2021-01-01",
    "unknown",
    "9" * 22,
    "١٢٣",
]
SENTIMENT_NAMES = [
    "negatif",
    "negatif",
    "neutre",
    "positif",
    "positif",
    "Positif",
    "unknown",
    "negatif ",
    "",
    None,
]
SEQUENCE_NUMBERS = [
    0,
    0,
    0,
    0,
    0,
    1,
    2,
    5,
    99,
    100,
    101,
    65_436,
    65_437,
    65_535,
    65_536,
    65_537,
    65_635,
    65_636,
    999_999,
    1_000_000,
    2**32 - 1,
    2**32,
    2**48 + 7,
    LARGEST - 99,
    LARGEST,
    -1,
    -100,
    -65_537,
    SMALLEST,
    SMALLEST + 99,
]
LABELS = [0.0, 1.0, 2.0, 2.9, -0.5, -1.5, 1e19, None, NAN, INFINITY]
PROBABILITIES = [
    [1.0, 0.0, 0.0],
    [0.0, 0.0, 1.0],
    [0.3, 0.3, 0.4],
    [0.3, 0.3, 0.4],
    [0.1, 0.2, 0.7],
    [0.2, 0.6, 0.2],
    [-0.0, 0.5, 0.5],
    [1e-300, 0.1, 0.9],
    [],
    [0.5, 0.5],
    [0.25] * 4,
    [None, 0.5, 0.5],
    [NAN, 0.5, 0.5],
    [-0.1, 0.6, 0.5],
    [1.1, 0.0, 0.0],
]
ORDERS = [
    "0",
    "7",
    "007",
    "+7",
    " 7 ",
    "-3",
    "8",
    "9",
    "7.5",
    "n7",
    "",
    "\t7",
    str(LARGEST),
    str(LARGEST + 1),
    8,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b"null",
    b"5",
    b'"text"',
    b"[1, 2]",
    b'[{"id": "1"}]',
    b'{"id": "1", "text": "cut',
    b'{"id": "1"} trailing',
    b'{"id": "1"}{"id": "2"}',
    b'{"id": "1"},{"id": "2"}',
    b'{"id": "1"}]',
    b"{'id': '1'}",
    b'{"text": "\xff"}',
    b"\xfe\xed\xc3(",
    b'{"text": "raw\nbreak"}',
]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b' {"order": "3"}\n',
    b'{"Order": "4", "TEXT": "case"}',
    b'{"order": 5, "score": true, "text": [1,2]}',
    b'{"extra": {"order": "6"}, "text": null}',
    b'{"order": "\\u0031", "text": "\\ud83c\\udf75\\n"}',
]
CSV_LINES = [
    "",
    " ",
    "Id,ProductId,UserId,ProfileName,HelpfulVotes,TotalVotes,Score,Time,Summary,Text",
    "Id,ProductId,",
    "1,P,U,N,0,0,5,1,S,first edit",
    "001,P,U,N,0,0,4,1,S,second edit",
    "2,,,,,,,,,",
    '"3","","",,,,"5",,,""',
    '900,P,U,"Al ""Tea, Fan"" B",0,0,5,1,S,"said ""wow"", then left"',
    "901, P ,U,N,0,0, 5,1,S,back\\slash\\",
    '902,P,U,N,0,0,5,1,S,""""',
    "903,P,U,N,0,0,5,1,S,carriage\rreturn 🍵",
    ",P,U,N,0,0,5,1,S,no id",
    "x9,P,U,N,0,0,5,1,S,bad id",
    "-4,P,U,N,0,0,5,1,S,signed id",
    "9" * 18 + ",P,U,N,0,0,5,1,S,long id",
    "9" * 19 + ",P,U,N,0,0,5,1,S,too long id",
    "4,P,U,N,0,0,5,1,short",
    "4,P,U,N,0,0,5,1,S,too,long",
    "4,P,U,N,0,0,5,1,S,T,",
    '4,P,U,N,0,0,5,1,S,"open',
    '4,P,U,N,0,0,5,1,S,in"side',
    '4,P,U,N,0,0,5,1,S,"a"b',
    '4,P,U,N,0,0,5,1,S, "a"',
    '4,P,U,N,0,0,5,1,S,"a\\"b"',
    '4,P,U,N,0,0,5,1,S,T,"',
    "4;P;U;N;0;0;5;1;S;T",
    '904,P,U,N,0,0,5,1,S,"' + 'long, ""quoted"" ' * 20_000 + '"',
]


def _tables() -> dict[str, list[tuple]]:
    choice = random.Random(7).choice

    def random_timestamp() -> datetime:
        return START + timedelta(
            minutes=choice(range(80)), microseconds=choice([0, 0, -1, 59_999_999])
        )

    ids = [SMALLEST, -1, *range(1, 400), LARGEST]
    holdout_seq_nos = sorted({*SEQUENCE_NUMBERS[:20], 3, 4})
    payloads = (
        MALFORMED_PAYLOADS
        + EDGE_CASE_PAYLOADS
        + [
            json.dumps(
                {
                    "id": "m",
                    "order": choice(ORDERS),
                    "score": choice(["0", "1", "2", *SCORES]),
                    "summary": "",
                    "text": text,
                },
                ensure_ascii=choice([True, False]),
            ).encode()
            for text in TEXTS * 3
        ]
    )
    random.Random(8).shuffle(payloads)
    holdout_texts = {seq_no: choice(TEXTS) for seq_no in holdout_seq_nos}
    streaming_rows = [
        (
            seq_no,
            choice([(holdout_texts.get(seq_no) or "")[:150], None, "other"]),
            choice(["0", "1", "2", "5", None]),
            choice(SENTIMENT_NAMES),
            choice([0, 1, 2, 2, 7, None]),
            random_timestamp(),
        )
        for seq_no in SEQUENCE_NUMBERS * 6
    ]
    tables = {
        "reviews": [
            (
                n,
                choice(PRODUCTS),
                choice(["u1", "u2", "", None]),
                choice(TEXTS),
                "0",
                None,
                choice(SCORES),
                choice(TIMES),
                choice(TEXTS),
                choice(TEXTS),
            )
            for n in ids
        ],
        "review_lines": [
            (n, "delivery.csv", line)
            for n, line in enumerate(CSV_LINES + CSV_LINES[6:9])
        ],
        "review_messages": [
            (3 * n - 10, random_timestamp(), payload)
            for n, payload in enumerate(payloads)
        ],
        "scored_reviews": [
            (
                n,
                choice(TEXTS[1:14] + ["x" * 100, "x" * 101, "🍪" * 300, "tea " * 300]),
                choice([0.0, 1.0, 2.0, 2.0, 2.0, 1.5, NAN]),
                choice(PRODUCTS) or "",
                choice(TIMES) or "",
                choice(["train", "train", "validation", "test", "test", "Test"]),
                choice([0.0, 2.0, 2.0, 7.0]),
                choice(PROBABILITIES),
            )
            for n in ids
        ],
        "test_set": [
            (n, text, label, choice(PRODUCTS), choice(TIMES))
            for (n, text), label in zip(holdout_texts.items(), cycle(LABELS))
        ],
        "test_predictions": [
            (
                n,
                choice(TEXTS),
                choice(SENTIMENT_NAMES[2:]),
                choice(SENTIMENT_NAMES),
                choice([True, True, False, None]),
                choice(PRODUCTS),
                0,
            )
            for n in [*range(2, 31), 65_535, -1, LARGEST]
        ],
        "streaming_predictions": streaming_rows + streaming_rows[:20],
        "model_metrics": [
            ("Zeta", 0.1, 0.2, 1, 1, 1),
            ("Alpha", 0.81055, 1.0, 8, 1, 1),
        ],
        "stop_words": [
            ("the",),
            ("The",),
            ("ALSO",),
            ("don't",),
            ("i",),
            ("a ",),
            ("it",),
            ("it",),
        ],
    }
    score_types = cycle(["class", "stars", "STARS", "thumbs", None])
    return tables | {
        "recent_reviews": [
            (1000 + n, *review[1:]) for n, review in enumerate(tables["reviews"][:60])
        ],
        "rated_messages": [
            (offset, sent_at, next(score_types), payload)
            for offset, sent_at, payload in tables["review_messages"]
        ],
        "model_weights": [
            (
                n,
                [1.5, 0.25, 3.0, None, NAN][n % 5],
                n % 7 / 4,
                [0.5, -1.0, INFINITY][n % 3],
                n % 11 / 8,
            )
            for n in (*range(-2, 10_000), LARGEST)
            if n % 13
        ],
    }


TABLES = _tables()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 3) -> str:
    """Write each table under ``data_dir``, distributing its rows round-robin across ``files`` Parquet files."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(files):
            pq.write_table(
                arrow_table(rows[part::files], schemas.TABLES[name]),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)
