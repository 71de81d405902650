"""CLI tests. All pages, texts and addresses are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from starsift.llm import cli
from tests.helpers import make_df
from tests.llm.samples import as_counter, documents, generate_text, collect_row_counts


@pytest.fixture
def command(spark, tmp_path):
    """Return a helper that runs a CLI command on a DataFrame and reads back its output table."""

    def run_command(name, input_df, *options):
        input_df.write.parquet(input_path := f"{tmp_path}/before-{name}")
        cli.run(
            spark,
            cli.build_parser().parse_args(
                [name, input_path, f"{tmp_path}/{name}", *options]
            ),
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    return run_command


def test_chained_commands_convert_html_pages_to_token_shards(spark, tmp_path, command):
    rng = random.Random(4)
    first_text, second_text, benchmark_text = (generate_text(rng, 40) for _ in range(3))
    texts = [
        first_text,
        first_text,
        "Too short.",
        benchmark_text,
        f"{second_text} Ask a@mail.example now.",
    ]
    pages_df = make_df(
        spark,
        list(enumerate(f"<nav>Home</nav><p>{text}" for text in texts)),
        "doc_id bigint, html string",
    )
    make_df(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )

    docs_df = command(
        "drop-near-duplicates", command("clean", command("extract", pages_df))
    )
    docs_df = command(
        "redact",
        command("decontaminate", docs_df, "--benchmark", f"{tmp_path}/benchmark"),
    )
    decoded_df = command(
        "decode", command("shard", command("encode", docs_df), "--shards", "3")
    )
    assert collect_row_counts(decoded_df, "doc_id", "decoded_text") == as_counter(
        [(0, first_text), (4, f"{second_text} Ask [EMAIL] now.")]
    )


def test_duplicate_spans_are_removed_at_configured_length(spark, command):
    docs_df = documents(spark, [(1, "one two three four"), (2, "zero one two three")])
    assert collect_row_counts(
        command("cut-passages", docs_df, "--words", "3"), "kept_text"
    ) == as_counter([("one two three four",), ("zero",)])
    assert collect_row_counts(
        command("cut-bytes", docs_df, "--bytes", "13"), "n_removed"
    ) == as_counter([(13,), (13,)])


def test_urls_are_classified_from_labelled_examples(spark, tmp_path, command):
    labelled_urls = [(f"http://casino.test/{n}", True) for n in range(10)]
    make_df(spark, labelled_urls, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/labelled"
    )
    pages_df = make_df(
        spark, [("http://casino.example/",), ("http://tea.example/",)], "url string"
    )
    classified_df = command(
        "judge-urls", pages_df, "--labelled", f"{tmp_path}/labelled"
    )
    assert collect_row_counts(classified_df, "host", "verdict") == as_counter(
        [("casino.example", "block"), ("tea.example", "allow")]
    )


def test_conversations_are_repaired_mixed_and_aligned(spark, tmp_path, command):
    turns = [
        (1, 0, "user", "Tea, please."),
        (1, 1, "user", "Tea, please."),
        (1, 2, "user", "Right away!"),
    ]
    repaired_df = command(
        "repair",
        make_df(spark, turns, "conv_id bigint, turn bigint, role string, text string"),
    )
    make_df(spark, [("assistant", 1.0)], "source string, weight double").write.parquet(
        f"{tmp_path}/weights"
    )
    docs_df = repaired_df.selectExpr("turn AS doc_id", "role AS source", "text")
    mixed_df = command(
        "mix", docs_df, "--weights", f"{tmp_path}/weights", "--block-words", "2"
    )
    assert collect_row_counts(mixed_df, "slot", "text") == as_counter(
        [(0, "Right away!"), (1, "Right away!")]
    )
    assert collect_row_counts(
        command("align", mixed_df), "slot", "n_groups"
    ) == as_counter([(0, 3), (1, 3)])


def test_existing_output_is_not_overwritten(spark, tmp_path, command):
    (tmp_path / "clean").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        command("clean", documents(spark, [(1, "text")]))
