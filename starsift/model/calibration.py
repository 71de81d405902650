"""Temperature scaling: calibrating over- or underconfident probabilities without retraining.

Scaling at temperature T raises each probability to the power 1/T and renormalizes them to sum to
one. This preserves the ranking of each row's classes, so predictions do not change.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    get,
    greatest,
    lit,
    ln,
    posexplode,
    size,
)

from starsift.functions.labels import CLASS_INDEXES, CLASS_NAMES, is_valid_class_index
from starsift.functions.numbers import constant_array
from starsift.operators.evaluation import MIN_PROBABILITY
from starsift.session import cached

COLDEST, HOTTEST = 0.1, 10.0

_RELATIVE_ERROR = 1e-7
_CANDIDATES_PER_PASS = 21


def filter_calibration_rows(scored: DataFrame) -> DataFrame:
    """Keep rows with a valid ``label`` and a ``probability`` array holding one value in [0, 1] per class."""
    valid_df = scored.where(
        is_valid_class_index(col("label")) & (size("probability") == len(CLASS_NAMES))
    )
    for index in CLASS_INDEXES:
        valid_df = valid_df.where(get("probability", index).between(0, 1))
    return valid_df


def _clipped_probability(probability: Column, index: Column | int) -> Column:
    return greatest(get(probability, index), lit(MIN_PROBABILITY))


def apply_temperature(probability: Column, temperature: float) -> Column:
    """Rescale a probability array at a temperature between ``COLDEST`` and ``HOTTEST``."""
    powers = [
        F.pow(_clipped_probability(probability, index), 1 / temperature)
        for index in CLASS_INDEXES
    ]
    return array(*(power / sum(powers) for power in powers))


def _compute_loss_gradients(margins: DataFrame, exponents: np.ndarray) -> np.ndarray:
    """Compute the derivative of the total log loss at each exponent 1/T in a single pass."""
    exploded = margins.select(
        "*",
        posexplode(constant_array(exponents.tolist(), "double")).alias(
            "trial", "exponent"
        ),
    )
    odds = {name: exp(col("exponent") * col(name)) for name in margins.columns}
    expected_margin = sum(
        col(name) * class_odds for name, class_odds in odds.items()
    ) / sum(odds.values())
    return np.array(
        [
            gradient
            for _, gradient in sorted(
                exploded.groupBy("trial").agg(F.sum(expected_margin)).collect()
            )
        ]
    )


def fit_temperature(held_out: DataFrame) -> float:
    """Find the temperature that minimizes log loss on rows from ``filter_calibration_rows``; 1 if the loss is constant.

    The loss is convex in 1/T, so its minimum is where the gradient changes sign. Each pass over the rows
    evaluates the gradient on a grid of candidates and narrows the search to the interval with the sign change.
    """
    probability = col("probability")
    true_log_prob = ln(_clipped_probability(probability, col("label").cast("int")))
    margin_columns = (
        (ln(_clipped_probability(probability, index)) - true_log_prob).alias(
            CLASS_NAMES[index]
        )
        for index in CLASS_INDEXES
    )
    low, high = 1 / HOTTEST, 1 / COLDEST
    with cached(held_out.select(*margin_columns)) as margins:
        if margins.where(greatest(*map(F.abs, CLASS_NAMES)) > 0).isEmpty():
            return 1.0
        while high / low > 1 + _RELATIVE_ERROR:
            candidates = np.geomspace(low, high, _CANDIDATES_PER_PASS)
            n_negative_gradients = int(
                (_compute_loss_gradients(margins, candidates) < 0).sum()
            )
            low, high = (
                candidates[max(n_negative_gradients - 1, 0)],
                candidates[min(n_negative_gradients, len(candidates) - 1)],
            )
    return float(2 / (low + high))
