"""Test the report, trend and evaluation plans against hand-computed results on a small dataset."""

from datetime import datetime, timedelta
from math import log

import pytest

from starsift.plans import evaluation, reports, trends
from tests import awkward
from tests.helpers import to_sorted_tuples

JANUARY = "1609459200"
APRIL = "1617235200"
OCTOBER = "1633046400"
NOON = datetime(2026, 3, 2, 12)
ONE_PM = NOON + timedelta(hours=1)

RATINGS = (
    [("A", "1", JANUARY)] * 4
    + [("A", "5", JANUARY)] * 4
    + [("A", "2", APRIL), ("A", "3", OCTOBER)]
)
RATINGS += [("B", "4", "soon"), ("B", "5.0", APRIL)]

TABLES = {name: [] for name in awkward.TABLES} | {
    "reviews": [
        (n, product, "u", "n", "0", "0", score, time, None, "text")
        for n, (product, score, time) in enumerate(RATINGS)
    ],
    "scored_reviews": [
        (1, "good", 2.0, "A", JANUARY, "test", 2.0, [0.125, 0.125, 0.75]),
        (2, "fine", 2.0, "A", JANUARY, "test", 0.0, [0.5, 0.25, 0.25]),
        (3, "", 0.0, "B", "soon", "test", 0.0, [0.5, 0.25, 0.25]),
        (4, "x" * 101, 1.0, "B", JANUARY, "test", 2.0, [0.125, 0.125, 0.75]),
    ],
    "test_predictions": [
        (0, "a", "positif", "positif", True, "A", 0),
        (1, "b", "positif", "negatif", False, "A", 0),
        (2, "c", "negatif", "negatif", True, "B", 0),
        (3, "d", "Neutre", "positif", None, None, 0),
    ],
    "streaming_predictions": [
        (1, "first", "2", "positif", 2, NOON),
        (2, "second", "0", "negatif", 0, NOON),
        (101, "third", "1", "neutre", 1, ONE_PM),
        (101, None, None, "unknown", 7, ONE_PM),
    ],
    "model_metrics": [("M", 0.8125, 0.5, 8, 1, 1)],
}

FEED = [
    (1, 101, "😐 neutre", "third..."),
    (2, 101, "😠 unknown", "..."),
    (3, 2, "😠 negatif", "second..."),
    (4, 1, "😊 positif", "first..."),
]
SERIES = [(1, 1, 2), (2, 2, 0), (3, 101, 7), (4, 101, 1)]
CONFUSION_SHARES = {
    ("positif", "positif"): 0.5,
    ("positif", "negatif"): 0.5,
    ("negatif", "negatif"): 1.0,
    ("unknown", "positif"): 1.0,
}
SENTIMENT_NAMES = ("negatif", "neutre", "positif", "unknown")

EXPECTED = {
    reports.sentiment_counters: [(4, 1, 1, 1)],
    reports.latest_predictions: [
        (1, 101, 1, "neutre", "third"),
        (2, 101, 7, "unknown", None),
        (3, 2, 0, "negatif", "second"),
        (4, 1, 2, "positif", "first"),
    ],
    reports.sentiment_series: SERIES,
    reports.recent_feed: FEED,
    reports.live_report_job: [
        *(
            ("counters", n, name, None, 1 if n > 1 else 4, None)
            for n, name in enumerate(["total", "positif", "neutre", "negatif"], 1)
        ),
        *(
            ("feed", n, name, seq_no, None, preview)
            for n, seq_no, name, preview in FEED
        ),
        *(("series", n, None, seq_no, value, None) for n, seq_no, value in SERIES),
    ],
    reports.sentiment_distribution: [("Neutre", 0), ("Négatif", 2), ("Positif", 2)],
    reports.sample_accuracy: [(2, 4, "50.00%")],
    reports.product_counts: [
        ("A", 2, 1, 0, 1, 1),
        ("B", 1, 0, 0, 1, 1),
        (None, 1, 1, 0, 0, 0),
    ],
    reports.top_products: [(1, "A", 2), (2, "B", 1), (3, None, 1)],
    reports.filter_predictions: [
        ("correct", 0, "a", "positif", "A"),
        ("correct", 2, "c", "negatif", "B"),
        ("negatif", 1, "b", "negatif", "A"),
        ("negatif", 2, "c", "negatif", "B"),
    ],
    reports.offline_report_job: [
        ("accuracy", 1, None, 2, "50.00%"),
        ("distribution", 1, "Positif", 2, None),
        ("distribution", 2, "Neutre", 0, None),
        ("distribution", 3, "Négatif", 2, None),
        ("model", 1, "val_accuracy", None, "81.25%"),
        ("model", 2, "test_accuracy", None, "50.00%"),
        ("model", 3, "model", None, "M"),
        ("top_products", 1, "A", 2, None),
        ("top_products", 2, "B", 1, None),
        ("top_products", 3, None, 1, None),
        ("total", 1, None, 4, None),
    ],
    evaluation.evaluate_accuracy: [
        ("test", 4, 2, 0.5, 0.5, -log(0.75 * 0.25 * 0.5 * 0.125) / 4)
    ],
    evaluation.confusion_matrix: [
        (
            actual,
            predicted,
            int((actual, predicted) in CONFUSION_SHARES),
            (
                None
                if actual == "neutre"
                else CONFUSION_SHARES.get((actual, predicted), 0.0)
            ),
        )
        for actual in SENTIMENT_NAMES
        for predicted in SENTIMENT_NAMES
    ],
    evaluation.class_metrics: [
        ("test", "negatif", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("test", "neutre", 1, 0, 0, None, 0.0, 0.0),
        ("test", "positif", 2, 2, 1, 0.5, 0.5, 0.5),
    ],
    evaluation.class_auc: [
        ("test", "negatif", 1, 3, 2.5 / 3),
        ("test", "neutre", 1, 3, 0.5 / 3),
        ("test", "positif", 2, 2, 0.5),
    ],
    evaluation.probability_calibration: [
        ("test", 5, 2, 0.5, 0.5, 1.0, 0.5),
        ("test", 7, 2, 0.75, 0.5, 0.5, 0.5),
    ],
    evaluation.confident_errors: [
        (1, 4, "neutre", "positif", 0.125, "x" * 100),
        (2, 2, "positif", "negatif", 0.25, "fine"),
    ],
    evaluation.accuracy_slices: [
        ("all", "all", 4, 2, 0.5),
        ("length", "0", 1, 1, 1.0),
        ("length", "1-100", 2, 1, 0.5),
        ("length", "101-300", 1, 0, 0.0),
        ("year", "2021", 3, 1, 1 / 3),
        ("year", "unknown", 1, 1, 1.0),
    ],
    trends.monthly_sentiment_trend: [
        ("2021-01", 8, 4, 0, 4, 3.0, 1, 8),
        ("2021-04", 1, 1, 0, 0, 2.0, 1, 9),
        ("2021-10", 1, 0, 1, 0, 3.0, 1, 10),
        ("unknown", 1, 0, 0, 1, 4.0, 1, None),
    ],
    trends.most_negative_products: [(1, "A", 10, 5, 0.5)],
    trends.product_sentiment_change: [
        ("A", "2021-Q1", 8, 0.5, 0, None, None),
        ("A", "2021-Q2", 1, 1.0, 8, 0.5, 0.5),
        ("A", "2021-Q4", 1, 0.0, 0, None, None),
    ],
    trends.sentiment_moving_average: [(1, 1, 2.0), (2, 2, 1.0), (101, 2, 0.5)],
    trends.prediction_drift: [
        (NOON, 2, 0.5, 0.0, 0.5, 0.0),
        (ONE_PM, 1, 0.0, 1.0, 0.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("example"), TABLES, files=2)


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_matches_hand_computed_results(spark, example_dir, plan):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[plan]
    ]
    assert to_sorted_tuples(plan(spark, example_dir)) == expected
