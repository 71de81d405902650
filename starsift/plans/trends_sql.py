"""SQL equivalents of the ``plans.trends`` results."""

from starsift.plans.shared_sql import REVIEW_TIMESTAMP, IS_VALID_REVIEW, window_start

MONTHLY_SENTIMENT_TREND = f"""
    SELECT *, CASE WHEN review_month <> 'unknown'
                   THEN sum(n_reviews) OVER (ORDER BY review_month) END::BIGINT AS n_to_date
    FROM (SELECT coalesce(strftime({REVIEW_TIMESTAMP}, '%Y-%m'), 'unknown') AS review_month, count(*) AS n_reviews,
                 count(*) FILTER (score < '3') AS negatif, count(*) FILTER (score = '3') AS neutre,
                 count(*) FILTER (score > '3') AS positif, avg(score::INTEGER) AS mean_stars,
                 count(DISTINCT product_id) AS n_products
          FROM reviews WHERE {IS_VALID_REVIEW} GROUP BY review_month)"""

MOST_NEGATIVE_PRODUCTS = f"""
    SELECT row_number() OVER (ORDER BY negative_share DESC, n_reviews DESC, product_id)::INTEGER AS rank_no, *
    FROM (SELECT product_id, count(*) AS n_reviews, count(*) FILTER (score < '3') AS n_negative,
                 n_negative / n_reviews AS negative_share
          FROM reviews WHERE {IS_VALID_REVIEW} GROUP BY product_id HAVING count(*) >= 10)
    QUALIFY rank_no <= 10"""

PRODUCT_SENTIMENT_CHANGE = f"""
    WITH quarters AS (
        SELECT product_id, year({REVIEW_TIMESTAMP}) * 4 + quarter({REVIEW_TIMESTAMP}) - 1 AS quarter_no,
               count(*) AS n_reviews, count(*) FILTER (score < '3') / count(*) AS negative_share
        FROM reviews WHERE {IS_VALID_REVIEW} AND {REVIEW_TIMESTAMP} IS NOT NULL GROUP BY product_id, quarter_no)
    SELECT this.product_id, printf('%d-Q%d', this.quarter_no // 4, this.quarter_no % 4 + 1) AS review_quarter,
           this.n_reviews, this.negative_share, coalesce(prior.n_reviews, 0) AS previous_reviews,
           prior.negative_share AS previous_share, this.negative_share - prior.negative_share AS share_change
    FROM quarters AS this
    LEFT JOIN quarters AS prior ON prior.product_id = this.product_id AND prior.quarter_no = this.quarter_no - 1"""

SENTIMENT_MOVING_AVERAGE = """
    SELECT DISTINCT seq_no, count(*) OVER recent AS n_rows, avg(sentiment_value) OVER recent AS mean_sentiment
    FROM streaming_predictions WHERE sentiment_value IN (0, 1, 2)
    WINDOW recent AS (ORDER BY seq_no::HUGEINT RANGE BETWEEN 99 PRECEDING AND CURRENT ROW)"""

PREDICTION_DRIFT = f"""
    WITH hours AS (
        SELECT {window_start("stored_at", 3600)} AS hour_start, count(*) AS n_rows,
               avg((predicted_sentiment = 'negatif')::INTEGER) AS share_negatif,
               avg((predicted_sentiment = 'neutre')::INTEGER) AS share_neutre,
               avg((predicted_sentiment = 'positif')::INTEGER) AS share_positif
        FROM streaming_predictions WHERE predicted_sentiment IN ('negatif', 'neutre', 'positif')
        GROUP BY hour_start),
    offline AS (
        SELECT predicted_label FROM test_predictions WHERE predicted_label IN ('negatif', 'neutre', 'positif'))
    SELECT *, (abs(share_negatif - (SELECT avg((predicted_label = 'negatif')::INTEGER) FROM offline))
             + abs(share_neutre - (SELECT avg((predicted_label = 'neutre')::INTEGER) FROM offline))
             + abs(share_positif - (SELECT avg((predicted_label = 'positif')::INTEGER) FROM offline))) / 2 AS distance
    FROM hours"""
