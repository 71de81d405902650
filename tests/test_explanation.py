import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from starsift import schemas
from starsift.functions.labels import CLASS_NAMES
from starsift.model import complaints, explanation
from starsift.model.classifier import score
from starsift.operators.corpus import build_corpus, with_clean_text
from starsift.plans import training
from starsift.sources.tables import open_table
from tests import awkward
from tests.helpers import (
    make_df,
    get_physical_plan,
    records,
    make_reviews_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def reading(model):
    """Return a tokenizer matching the model's and a lookup for a word's centered, IDF-scaled class weights."""
    _, remover, hashing_tf, idf, regression = model.stages
    stop_words = set(remover.getStopWords())
    coefficients = regression.coefficientMatrix.toArray()
    weights = (coefficients - coefficients.mean(axis=0)) * idf.idf.toArray()

    def tokenize(clean_text: str) -> list[str]:
        return [
            word
            for word in re.split(r"[\t-\r ]", clean_text)
            if word and word not in stop_words
        ]

    return tokenize, cache(lambda word: weights[:, hashing_tf.indexOf(word)])


def test_top_terms_are_frequent_terms_with_highest_weights(
    spark, data_dir, model, reading
):
    tokenize, get_weights = reading
    corpus = build_corpus(open_table(spark, data_dir, "reviews"))
    texts = [row["clean_text"] for row in records(corpus)]
    doc_freqs = Counter(word for text in texts for word in set(tokenize(text)))
    frequent_words = [word for word, n in doc_freqs.items() if n >= 0.01 * len(texts)]
    expected = [
        (name, word, rank, pytest.approx(get_weights(word)[index]), doc_freqs[word])
        for index, name in enumerate(CLASS_NAMES)
        for rank, word in enumerate(
            sorted(frequent_words, key=lambda word: (-get_weights(word)[index], word))[
                :20
            ],
            1,
        )
    ]
    assert to_sorted_tuples(explanation.get_top_terms(model, corpus)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_explanations_list_top_contributions_per_review(
    spark, data_dir, model, reading
):
    tokenize, get_weights = reading
    sample = [
        row["review_text"]
        for row in records(open_table(spark, data_dir, "reviews").limit(100))
    ]
    documents = with_clean_text(
        make_reviews_df(spark, [("5", text) for text in awkward.TEXTS + sample])
    )
    explanations = defaultdict(list)
    for review_id, *row in to_sorted_tuples(
        explanation.explain_predictions(model, documents, limit=3)
    ):
        explanations[review_id].append(tuple(row))

    for review in records(score(model, documents)):
        index = int(review["prediction"])
        terms = [
            (word, n, n * get_weights(word)[index])
            for word, n in Counter(tokenize(review["clean_text"])).items()
        ]
        top_terms = sorted(terms, key=lambda term: (-term[2], term[0]))[:3] or [
            (None, None, None)
        ]
        prediction = (CLASS_NAMES[index], max(review["probability"]))
        expected = [
            pytest.approx((*prediction, rank, *term))
            for rank, term in enumerate(top_terms, 1)
        ]
        assert explanations[review["review_id"]] == expected


def test_explode_and_sort_run_after_shuffle(spark, data_dir, model):
    documents = with_clean_text(open_table(spark, data_dir, "reviews"))
    rank_stage, scan_stage = get_physical_plan(
        explanation.explain_predictions(model, documents)
    ).split("Exchange hashpartitioning")
    assert "Sort " not in scan_stage and "Generate " not in scan_stage
    assert rank_stage.count("Sort ") == 1


@pytest.mark.parametrize("text", ["", "stale bitter tea " * 10], ids=["empty", "words"])
def test_partition_size_stays_bounded_as_input_grows(spark, model, text):
    cores = spark.sparkContext.defaultParallelism
    target_rows = 200
    for n_reviews in (target_rows * cores, 4 * target_rows * cores):
        documents = spark.range(n_reviews, numPartitions=1).select(
            col("id").alias("review_id"), lit(text).alias("clean_text")
        )
        explanations = explanation.explain_predictions(
            model, documents, bytes_per_task=target_rows * (len(text) + 8)
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in set(
                to_sorted_tuples(explanations.select(spark_partition_id(), "review_id"))
            )
        )
        assert (
            partition_sizes.total() == n_reviews
            and max(partition_sizes.values()) < 1.5 * target_rows
        )


def test_duplicate_ids_are_ranked_together_regardless_of_partition_size(spark, model):
    rows = [
        (1, "stale bitter"),
        (1, "tasty fresh"),
        (None, "awful box"),
        (None, "great tea"),
        (2, ""),
    ]
    documents = make_df(spark, rows, "review_id bigint, clean_text string")
    expected, actual = (
        to_sorted_tuples(explanation.explain_predictions(model, documents, 3, size))
        for size in (2**20, 4)
    )
    assert actual == expected and Counter(review_id for review_id, *_ in expected) == {
        1: 3,
        None: 3,
        2: 1,
    }
    assert explanation.explain_predictions(model, documents.limit(0)).isEmpty()


def test_detects_synthetic_complaint_topics_among_noise(spark):
    rng = random.Random(4)
    topic_sizes = {
        "crushed dented box": 90,
        "moldy rotten smell": 60,
        "refund overcharged price": 30,
    }
    noise_words = "tea coffee bought morning kitchen friend weeks order".split()

    def make_text(words: str) -> str:
        return " ".join(rng.sample(words.split(), 2) + rng.choices(noise_words, k=6))

    reviews = [
        ("1", make_text(words)) for words, n in topic_sizes.items() for _ in range(n)
    ]
    reviews += [("1", None), ("2", "tea"), ("1", "   ")] + [
        ("5", make_text("tasty fresh")) for _ in range(300)
    ]
    topics = records(
        complaints.summarize_complaint_topics(
            build_corpus(make_reviews_df(spark, reviews)), topics=3, products=2
        )
    )

    actual = {
        frozenset((topic["top_words"] or "").replace(",", "").split()): topic[
            "n_reviews"
        ]
        for topic in topics
    }
    assert actual == {
        frozenset(): 3,
        **{frozenset(words.split()): n for words, n in topic_sizes.items()},
    }
    assert sum(topic["share"] for topic in topics) == pytest.approx(1)
    assert all(
        len(topic["top_products"].split(", ")) == 2
        for topic in topics
        if topic["topic_no"]
    )


def test_detects_rare_defect_and_its_product_regardless_of_partitioning(spark):
    rng = random.Random(9)
    common_words = [f"gripe{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    defect_words = ["glass", "shards", "splinter", "gums"]

    def sample_product() -> str:
        return "HOT" if rng.random() < 0.4 else f"P{rng.randrange(50)}"

    rows = [
        (" ".join(rng.sample(common_words, 3)), 0.0, sample_product())
        for _ in range(9990)
    ]
    rows += [
        (
            " ".join([*rng.sample(defect_words, 3), rng.choice(common_words)]),
            0.0,
            "NEW" if n < 4 else "HOT",
        )
        for n in range(10)
    ]
    rows += [("tasty tea", 2.0, sample_product()) for _ in range(30_000)]
    corpus = make_df(
        spark, [(n, *row, "1") for n, row in enumerate(rows)], schemas.CORPUS
    )

    baseline, *others = (
        to_sorted_tuples(
            complaints.summarize_complaint_topics(corpus.repartition(n), topics=5)
        )
        for n in (1, 4, 16)
    )
    assert others == [baseline, baseline]
    [(_, n_reviews, _, words, products, _, *metadata)] = [
        topic for topic in baseline if "glass" in (topic[3] or "")
    ]
    assert (n_reviews, set(words.split(", ")), products, metadata) == (
        10,
        set(defect_words),
        "NEW, HOT",
        [4, "linked words"],
    )
    for *_, word, _, others, n_words, kind in baseline[1:]:
        assert (word in common_words, n_words, kind) == (
            True,
            1,
            "single word",
        ) and word not in (others or "").split(", ")


def _make_corpus(spark, negatives: list[tuple[str, str]], n_positive: int):
    rows = [(text, 0.0, product) for text, product in negatives] + [
        ("tasty tea", 2.0, "TEA")
    ] * n_positive
    return make_df(
        spark, [(n, *row, "1") for n, row in enumerate(rows)], schemas.CORPUS
    )


def test_detects_rare_defect_among_thousands_of_higher_scoring_terms(spark):
    common_complaints = [(f"gripe{n}", "OLD") for n in range(2100)] * 8
    corpus = _make_corpus(
        spark, common_complaints + [("glass shards splinter", "NEW")] * 6, 60_000
    )
    defects = [
        topic
        for topic in records(complaints.summarize_complaint_topics(corpus))
        if topic["top_products"] == "NEW"
    ]
    assert [(topic["n_reviews"], topic["top_words"]) for topic in defects] == [
        (6, "glass, shards, splinter")
    ]


def test_reports_every_defect_and_topic_limit_only_truncates(spark):
    corpus = _make_corpus(
        spark, [(f"cracked{n} leaking{n}", f"P{n}") for n in range(30)] * 8, 1000
    )
    report = to_sorted_tuples(complaints.summarize_complaint_topics(corpus))
    assert {
        (n_reviews, words, products) for _, n_reviews, _, words, products, *_ in report
    } == {(8, f"cracked{n}, leaking{n}", f"P{n}") for n in range(30)}
    assert to_sorted_tuples(
        complaints.summarize_complaint_topics(corpus, topics=4)
    ) == [topic for topic in report if topic[0] <= 4]


def test_sample_top_terms_are_overrepresented_in_their_class(spark, data_dir):
    reviews = [
        (row["label"], set(row["clean_text"].split()))
        for row in records(build_corpus(open_table(spark, data_dir, "reviews")))
    ]
    terms = records(training.strongest_terms(spark, data_dir))
    for index, name in enumerate(CLASS_NAMES):
        class_docs, other_docs = (
            [words for label, words in reviews if (label == index) == in_class]
            for in_class in (True, False)
        )
        class_terms = [row["term"] for row in terms if row["sentiment"] == name]
        is_overrepresented = [
            sum(term in doc for doc in class_docs) / len(class_docs)
            > sum(term in doc for doc in other_docs) / len(other_docs)
            for term in class_terms
        ]
        assert len(class_terms) == 20 and sum(is_overrepresented) >= 12


def test_every_sample_review_is_explained(spark, data_dir):
    explanations = defaultdict(list)
    for review_id, _, _, rank, _, _, contribution in to_sorted_tuples(
        training.explain_predictions(spark, data_dir)
    ):
        explanations[review_id].append((rank, contribution))
    assert len(explanations) == open_table(spark, data_dir, "reviews").count()
    for rows in explanations.values():
        ranks, contributions = zip(*sorted(rows))
        assert ranks == (1, 2, 3, 4, 5)[: len(rows)] and list(contributions) == sorted(
            contributions, reverse=True
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_every_negative_review_is_in_one_topic(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    n_negative = (
        build_corpus(open_table(spark, input_dir, "reviews")).where("label = 0").count()
    )
    assert (
        sum(
            topic["n_reviews"]
            for topic in records(training.negative_review_topics(spark, input_dir))
        )
        == n_negative
    )
