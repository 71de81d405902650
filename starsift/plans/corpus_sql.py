"""Reference SQL queries for ``plans.corpus``."""

from starsift.plans.shared_sql import (
    CORPUS,
    LABEL,
    REVIEW_EPOCH_SECONDS,
    IS_VALID_REVIEW,
    cleaned,
)

VALID_SCORES = f"""
    SELECT review_id, score::INTEGER AS stars, {LABEL} AS label
    FROM reviews WHERE score IN ('1', '2', '3', '4', '5')"""

NORMALIZE_TEXT = (
    f"SELECT review_id, {cleaned('review_text')} AS clean_text FROM reviews"
)

CUSTOM_CLEANER = """
    SELECT review_id,
           lower(trim(regexp_replace(replace(coalesce(review_text, ''), '<br />', ' '),
                                     '[^A-Za-z0-9'']+', ' ', 'g'))) AS clean_text
    FROM reviews"""

LABELLED_CORPUS = CORPUS

REVIEW_REJECTIONS = """
    WITH judged AS (
        SELECT review_id, review_text,
               CASE WHEN score IS NULL THEN 'no_score'
                    WHEN score NOT IN ('1', '2', '3', '4', '5') THEN 'bad_score'
                    WHEN product_id IS NULL THEN 'no_product'
                    WHEN review_time IS NULL THEN 'no_time' ELSE 'kept' END AS outcome
        FROM reviews)
    SELECT outcome, count(review_id) AS n_reviews,
           count(review_id) FILTER (review_text IS NULL) AS n_null_text,
           count(review_id) / (SELECT nullif(count(*), 0) FROM reviews) AS share
    FROM (VALUES ('no_score'), ('bad_score'), ('no_product'), ('no_time'), ('kept')) AS outcomes(outcome)
    LEFT JOIN judged USING (outcome)
    GROUP BY outcome"""

SEQUENCE_NUMBER = f"""
    SELECT review_id, review_ts, row_number() OVER (ORDER BY review_ts NULLS LAST, review_id) - 1 AS seq_no
    FROM (SELECT review_id, {REVIEW_EPOCH_SECONDS} AS review_ts FROM reviews WHERE {IS_VALID_REVIEW})"""
