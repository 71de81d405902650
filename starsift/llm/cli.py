"""One corpus operator from a Parquet table to a new one: ``python -m starsift.llm <command> --help``."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.frames import create_empty_df
from starsift.llm import (
    alignment,
    bpe,
    decontamination,
    mixing,
    simhash,
    substring_dedup,
    suffix_dedup,
    url_filters,
)
from starsift.llm.batches import limit_arrow_batch_size
from starsift.llm.conversations import repair_conversations
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.pii import redact_personal_data
from starsift.llm.quality import filter_by_quality
from starsift.llm.sharding import build_uniform_tree, write_shards
from starsift.llm.storage import store
from starsift.session import build_session


def _extract(pages: DataFrame, args: Namespace) -> None:
    """Replace the html of each page by its main text."""
    store(extract_main_text(pages).drop("html"), args.output)


def _judge_urls(pages: DataFrame, args: Namespace) -> None:
    """Allow or block each url, by listed rules and by rules mined from labelled URLs."""
    spark = pages.sparkSession
    listed = (
        spark.read.parquet(args.listed)
        if args.listed
        else create_empty_df(spark, url_filters.LISTED_RULES_SCHEMA)
    )
    mined = url_filters.mine_url_rules(spark.read.parquet(args.labelled))
    store(url_filters.judge_urls(pages, listed, mined), args.output)


def _clean(docs: DataFrame, args: Namespace) -> None:
    """Remove the lines that are not prose, and the documents that lose too much."""
    store(filter_by_quality(docs), args.output)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each SimHash group."""
    store(simhash.drop_near_duplicates(docs, radius=args.radius), args.output)


def _cut_passages(docs: DataFrame, args: Namespace) -> None:
    """Add what is left of each text without the passages that an earlier document has."""
    store(substring_dedup.remove_repeated_passages(docs, args.words), args.output)


def _cut_bytes(docs: DataFrame, args: Namespace) -> None:
    """Add what is left of each text without the byte strings that the corpus has twice."""
    store(suffix_dedup.remove_repeated_bytes(docs, args.bytes), args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop the documents that a benchmark contaminates."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    store(decontamination.drop_contaminated(docs, benchmark, args.words), args.output)


def _redact(docs: DataFrame, args: Namespace) -> None:
    """Put placeholders in the place of personal data."""
    store(redact_personal_data(docs), args.output)


def _encode(docs: DataFrame, args: Namespace) -> None:
    """Replace each text by its token ids."""
    store(
        bpe.encode_documents(docs, bpe.Vocabulary.from_file(args.vocabulary)).drop(
            "text"
        ),
        args.output,
    )


def _decode(encoded: DataFrame, args: Namespace) -> None:
    """Add the text of each row's token ids."""
    store(
        bpe.decode_documents(encoded, bpe.Vocabulary.from_file(args.vocabulary)),
        args.output,
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents in shuffled order, with a folder for each shard."""
    write_shards(docs, build_uniform_tree(args.shards), args.output)


def _repair(messages: DataFrame, args: Namespace) -> None:
    """Make every conversation well formed, by the cheapest edits."""
    store(repair_conversations(messages), args.output)


def _mix(docs: DataFrame, args: Namespace) -> None:
    """Write blocks of equally many words, in an order that keeps the sources at their weights throughout."""
    settings = mixing.MixSettings(
        args.budget, args.max_epochs, args.block_words, args.seed
    )
    store(
        mixing.plan_mix(
            docs, docs.sparkSession.read.parquet(args.weights), settings
        ).blocks(docs),
        args.output,
    )


def _align(docs: DataFrame, args: Namespace) -> None:
    """Replace each text by its tokens in two vocabularies, and the groups in which they spell the same bytes."""
    a = alignment.ByteLevelTokenizer(bpe.Vocabulary.from_file(args.vocabulary))
    store(
        alignment.align_tokens(
            docs, a, alignment.PieceTokenizer.from_file(args.pieces)
        ).drop("text"),
        args.output,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starsift.llm",
        description="Prepare a text corpus, step by step.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable[[DataFrame, Namespace], None],
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.add_argument("input", help="a Parquet table")
        options.add_argument("output", help="a folder that does not exist yet")
        options.set_defaults(action=action)
        return options

    command(_extract)
    judging = command(_judge_urls)
    judging.add_argument("--labelled", required=True, help="a table of url and blocked")
    judging.add_argument("--listed", help="a table of host, path and verdict")
    command(_clean)
    command(_drop_near_duplicates).add_argument(
        "--radius",
        type=int,
        default=simhash.MAX_HAMMING_DISTANCE,
        help="differing bits",
    )
    command(_cut_passages).add_argument(
        "--words", type=int, default=substring_dedup.MIN_WORDS, help="shortest repeat"
    )
    command(_cut_bytes).add_argument(
        "--bytes", type=int, default=suffix_dedup.MIN_BYTES, help="shortest repeat"
    )
    checking = command(_decontaminate)
    checking.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    checking.add_argument(
        "--words",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="length of a window",
    )
    command(_redact)
    aligning = command(_align)
    aligning.add_argument(
        "--pieces",
        help=f"a SentencePiece model; else $TOKENIZER_DIR/{alignment.DEFAULT_SENTENCEPIECE_FILE}",
    )
    for options in (command(_encode), command(_decode), aligning):
        options.add_argument(
            "--vocabulary",
            help=f"a tokenizers file; else $TOKENIZER_DIR/{bpe.DEFAULT_VOCAB_FILE}",
        )
    command(_repair)
    blending = command(_mix)
    blending.add_argument(
        "--weights", required=True, help="a table of source and weight"
    )
    for name, default in vars(mixing.MixSettings()).items():
        blending.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    command(_shard).add_argument("--shards", type=int, required=True)
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    limit_arrow_batch_size(spark)
    args.action(spark.read.parquet(args.input), args)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    run(build_session(f"starsift {args.command}"), args)
