"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import random
import re

from starsift.llm import plans
from starsift.llm.pii import BootstrapSettings, find_personal_data, redact_personal_data
from tests.helpers import make_df, get_physical_plan, records
from tests.llm import brute_force
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a@b.example",
    "_c@d.test",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "007",
    "10.0.0.1",
    "4111111111111111",
    "4111 1111-1111 1111",
    "+1 (555) 010-0199",
    "é",
    "🍵",
    "\n",
    "x",
]


def _collect_base_spans(pii_df):
    return as_counter(
        (
            row["doc_id"],
            [
                (span["kind"], span["start"], span["end"])
                for span in row["pii_spans"]
                if span["kind"] != "identifier"
            ],
        )
        for row in records(pii_df)
    )


def _discover_identifiers(spark, texts, **options) -> set[str]:
    rows = records(
        find_personal_data(
            documents(spark, list(enumerate(texts))), BootstrapSettings(**options)
        )
    )
    return {
        row["text"][span["start"] : span["end"]]
        for row in rows
        for span in row["pii_spans"]
        if span["kind"] == "identifier"
    }


def test_base_spans_match_brute_force_on_random_fragments_and_edge_cases(spark):
    rng = random.Random(8)
    docs = [
        (100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))))
        for n in range(3000)
    ]
    docs += [
        *make_edge_case_documents(),
        (1, "é a@b.example"),
        (1, "é a@b.example"),
        (1, "10.0.0.1"),
        (None, "x 10.0.0.2"),
    ]
    pii_df = find_personal_data(with_conflicting_columns(documents(spark, docs)))
    assert _collect_base_spans(pii_df) == as_counter(
        (doc_id, brute_force.find_base_spans(text)) for doc_id, text in docs
    )
    assert_conflicting_columns_preserved(pii_df)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(pii_df))


def test_long_repetitive_text_avoids_overflow_and_quadratic_runtime(spark):
    docs = [
        (1, "1 " * 300_000),
        (2, "a" * 600_000 + " 1"),
        (3, "a@" + "b." * 200_000 + "c"),
        (4, "é 10.0.0.1 " * 20_000),
    ]
    redacted_texts = dict(
        collect_row_counts(redact_personal_data(documents(spark, docs)), "*").keys()
    )
    assert redacted_texts == {
        1: docs[0][1],
        2: docs[1][1],
        3: "[EMAIL]",
        4: "é [IP] " * 20_000,
    }


def test_bootstrap_learns_patterns_from_seeds_then_from_discovered_values(spark):
    seed_texts = [f"Please reach me at user{n}@mail.example today." for n in range(12)]
    first_round_texts = [f"Or reach me at 555-01{n:02d}." for n in range(4)]
    new_pattern_texts = [f"Pager no. 555-01{n:02d} is mine." for n in range(4)]
    unseen_value_texts = ["Pager no. ZX-99812 works too."]
    generic_texts = [f"Write to the admin{n}@mail.example list." for n in range(4)] + [
        "Go to the AB-12345 gate."
    ]
    generic_texts += [
        "We walk to the shop and to the park, or stay at home at noon."
    ] * 20
    texts = (
        seed_texts
        + first_round_texts
        + new_pattern_texts
        + unseen_value_texts
        + generic_texts
    )

    phone_numbers = {f"555-01{n:02d}" for n in range(4)}
    assert _discover_identifiers(spark, texts, rounds=1) == phone_numbers
    assert _discover_identifiers(spark, texts) == phone_numbers | {"ZX-99812"}


def test_bootstrap_learns_from_explicit_seeds_but_not_duplicates_of_one_seed(spark):
    texts = (
        ["badge id a@mail.example"] * 30
        + [f"badge id QQ-1000{n}" for n in range(4)]
        + ['password = "hunter2024"']
    )
    assert _discover_identifiers(spark, texts) == {"hunter2024"}
    seed_values = ("QQ-10000", "QQ-10001")
    assert _discover_identifiers(
        spark, texts, seed_values=seed_values, seed_patterns=()
    ) == {f"QQ-1000{n}" for n in range(4)}


def test_quoted_credentials_are_fully_redacted_and_prose_is_unchanged(spark):
    secrets = [
        "correct horse battery",
        "ab12",
        "pässwörd99",
        "twospaces99x!",
        "x",
        "it's",
        r"an \" escape",
        "yellow",
    ]
    expected = {
        f'é password =  "{secret}" é': 'é password =  "[IDENTIFIER]" é'
        for secret in secrets
    } | {
        "password = 'correcthorse'": "password = '[IDENTIFIER]'",
        '{"api_key": "p@ss!w0rd#+/", "n": 1}': '{"api_key": "[IDENTIFIER]", "n": 1}',
        'secret = "never closed\nnext line': 'secret = "[IDENTIFIER]\nnext line',
    }
    non_pii_texts = [
        'She said: "Absolutely".',
        "The key: the quick fox",
        'key = "yellow"',
        'colour = "yellow"',
        'pwd = ""',
    ]
    docs = list(enumerate([*expected, *non_pii_texts, *["x = y"] * 20]))
    redacted_df = redact_personal_data(documents(spark, docs))
    assert collect_row_counts(redacted_df, "doc_id", "text") == as_counter(
        (doc_id, expected.get(text, text)) for doc_id, text in docs
    )


def _reference_bootstrap_scores(pairs: list[tuple[str, str]]) -> dict[str, int]:
    """Compute the expected score per value for texts that each consist of one (pattern, value) pair."""
    scores = seed_scores = {value: 100 for _, value in pairs if "@" in value}
    while True:
        next_scores = dict(seed_scores)
        for pattern in {pattern for pattern, _ in pairs}:
            values = [value for pair_pattern, value in pairs if pair_pattern == pattern]
            score = sum(scores.get(value, 0) for value in values) // len(values)
            if score >= 50 and len(scores.keys() & values) >= 3:
                next_scores |= {
                    value: max(score, next_scores.get(value, 0))
                    for value in values
                    if value != "nothing"
                }
        if next_scores == scores:
            return scores
        scores = next_scores


def test_five_step_discovery_chain_matches_reference_bootstrap(spark):
    values_by_round = [
        [f"user{n}@mail.example" for n in range(3)],
        *([f"ID-{k}000{n}" for n in range(3)] for k in range(5)),
    ]
    pairs = []
    for pattern, known_values, new_values in zip(
        ["write", "pager", "badge", "k" * 200, "ticket"],
        values_by_round,
        values_by_round[1:],
    ):
        pairs += [
            (pattern, value) for value in known_values * 12 + new_values + ["nothing"]
        ]
    pairs += [
        ("gate", value) for value in [*values_by_round[2], "GT-12345", *["nothing"] * 5]
    ]
    texts = [
        f"{pattern}{' ' * (1 + n % 2 * 150)}{value}"
        for n, (pattern, value) in enumerate(pairs)
    ]
    rows = records(find_personal_data(documents(spark, list(enumerate(texts)))))
    scores = {
        row["text"][span["start"] : span["end"]]: round(100 * span["confidence"])
        for row in rows
        for span in row["pii_spans"]
    }
    assert scores == _reference_bootstrap_scores(pairs) and scores.keys() == {
        value for values in values_by_round for value in values
    }


def test_unquoted_credentials_are_fully_redacted_regardless_of_format(spark):
    expected = {
        "password = correcthorse": "password = [IDENTIFIER]",
        "password = Tr0ub4dor&3 now": "password = [IDENTIFIER] now",
        "é PWD:pä🍵s é, secret => abc é": "é PWD:[IDENTIFIER] é, secret => [IDENTIFIER] é",
        "password = P@ss.example!9 then": "password = [EMAIL] then",
        "key: password: hunter": "key: password: [IDENTIFIER]",
        "token = AB-12345, or else AB-12345": "token = [IDENTIFIER] or else [IDENTIFIER]",
        "my PIN is opensesame": "my PIN is [IDENTIFIER]",
        "monkey = correcthorse": "monkey = correcthorse",
        "password = ": "password = ",
    }
    docs = list(enumerate(expected)) * 2
    settings = BootstrapSettings(
        rounds=0, seed_patterns=(*BootstrapSettings().seed_patterns, "pin is")
    )
    redacted_df = redact_personal_data(documents(spark, docs), settings)
    assert collect_row_counts(redacted_df, "doc_id", "text") == as_counter(
        (doc_id, expected[text]) for doc_id, text in docs
    )


def test_redaction_handles_overlapping_spans_and_preserves_columns(spark):
    texts = [
        "é🍵 a@b.example, +1 555 010 0199 é",
        "10.0.0.1@b.example!",
        "version 3.1 of 2024",
        None,
        "",
    ]
    docs_df = make_df(
        spark,
        [(doc_id, text, "en", -1) for doc_id, text in enumerate(texts)],
        "doc_id bigint, text string, lang string, n_chars bigint",
    )
    expected = ["é🍵 [EMAIL], [PHONE] é", "[EMAIL]!", *texts[2:]]
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_row_counts(redacted_df, "*") == as_counter(
        (doc_id, text, "en", None if text is None else len(text))
        for doc_id, text in enumerate(expected)
    )
    assert redact_personal_data(documents(spark, [])).isEmpty()


def test_plan_matches_brute_force_on_sample_data(spark, data_dir):
    texts = dict(read_sample_table(data_dir, "documents", "doc_id", "text"))
    rows = records(plans.personal_data(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = brute_force.find_base_spans(texts[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == brute_force.sha256(",".join(formatted_spans))
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("identifier")
        ] == formatted_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in brute_force.PII_FORMATS
        )
