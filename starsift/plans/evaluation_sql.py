"""SQL equivalents of the plans in ``plans.evaluation``."""

from starsift.plans.shared_sql import CLASSES, REVIEW_TIMESTAMP, class_name

_VALID_CLASS_ROWS = (
    "SELECT * FROM scored_reviews WHERE label IN (0, 1, 2) AND prediction IN (0, 1, 2)"
)
_VALID_PROBABILITY_ROWS = f"""
    SELECT *, probability[try_cast(label AS INTEGER) + 1] AS true_probability FROM ({_VALID_CLASS_ROWS})
    WHERE len(probability) = 3 AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = 3"""
_CLASS_NAMES_SQL = "['negatif', 'neutre', 'positif', 'unknown']"

EVALUATE_ACCURACY = f"""
    SELECT split, count(*) AS n_reviews, count(*) FILTER (label = prediction) AS n_correct,
           n_correct / n_reviews AS accuracy, list_max(map_values(histogram(label))) / n_reviews AS majority_share,
           avg(-ln(greatest(true_probability, 1e-15))) AS log_loss
    FROM ({_VALID_PROBABILITY_ROWS}) GROUP BY split"""

CONFUSION_MATRIX = f"""
    WITH pairs AS (SELECT true_label, unnest({_CLASS_NAMES_SQL}) AS predicted_label FROM (SELECT unnest({_CLASS_NAMES_SQL}) AS true_label)),
    named AS (
        SELECT seq_no, CASE WHEN true_label IN {_CLASS_NAMES_SQL} THEN true_label ELSE 'unknown' END AS true_label,
               CASE WHEN predicted_label IN {_CLASS_NAMES_SQL} THEN predicted_label ELSE 'unknown' END AS predicted_label
        FROM test_predictions)
    SELECT true_label, predicted_label, count(seq_no) AS n_reviews,
           count(seq_no) / nullif(sum(count(seq_no)) OVER (PARTITION BY true_label), 0) AS share_of_true
    FROM pairs LEFT JOIN named USING (true_label, predicted_label)
    GROUP BY true_label, predicted_label"""

CLASS_METRICS = f"""
    SELECT split, {class_name("class_no")} AS sentiment, count(*) FILTER (label = class_no) AS n_true,
           count(*) FILTER (prediction = class_no) AS n_predicted,
           count(*) FILTER (label = class_no AND prediction = class_no) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS class_precision, n_correct / nullif(n_true, 0) AS class_recall,
           2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
    FROM (SELECT *, unnest([0, 1, 2]) AS class_no FROM ({_VALID_CLASS_ROWS}))
    GROUP BY split, class_no"""

CLASS_AUC = f"""
    WITH ranked AS (
        SELECT split, class_no, label = class_no AS in_class,
               rank() OVER (PARTITION BY split, class_no ORDER BY p)
                   + (count(*) OVER (PARTITION BY split, class_no, p) - 1) / 2 AS mean_rank
        FROM (SELECT split, label, unnest([0, 1, 2]) AS class_no, unnest(probability) AS p
              FROM ({_VALID_PROBABILITY_ROWS})))
    SELECT split, sentiment, count(*) FILTER (in_class) AS n_class, count(*) FILTER (NOT in_class) AS n_other,
           (sum(mean_rank) FILTER (in_class) - n_class * (n_class + 1) / 2) / nullif(n_class * n_other, 0) AS auc
    FROM ranked JOIN {CLASSES} USING (class_no)
    GROUP BY split, sentiment"""

PROBABILITY_CALIBRATION = f"""
    SELECT split, band_no, n_reviews, mean_confidence, n_correct / n_reviews AS accuracy,
           sum(n_reviews) OVER upward / sum(n_reviews) OVER (PARTITION BY split) AS coverage_from_here,
           sum(n_correct) OVER upward / sum(n_reviews) OVER upward AS accuracy_from_here
    FROM (SELECT split, least(floor(list_max(probability) * 10), 9)::INTEGER AS band_no, count(*) AS n_reviews,
                 avg(list_max(probability)) AS mean_confidence, count(*) FILTER (label = prediction) AS n_correct
          FROM ({_VALID_PROBABILITY_ROWS}) GROUP BY split, band_no)
    WINDOW upward AS (PARTITION BY split ORDER BY band_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

CONFIDENT_ERRORS = f"""
    SELECT row_number() OVER (ORDER BY true_probability, review_id)::INTEGER AS rank_no, review_id,
           {class_name("label")} AS true_label, {class_name("prediction")} AS predicted_label,
           true_probability, left(clean_text, 100) AS short_text
    FROM ({_VALID_PROBABILITY_ROWS}) WHERE split IN ('validation', 'test') AND prediction <> label
    QUALIFY rank_no <= 100"""

ACCURACY_SLICES = f"""
    SELECT dimension, slice_name, count(*) AS n_reviews, count(*) FILTER (label = prediction) AS n_correct,
           n_correct / n_reviews AS accuracy
    FROM (SELECT label, prediction, unnest(['all', 'length', 'year']) AS dimension,
                 unnest(['all',
                         CASE WHEN clean_text = '' THEN '0' WHEN length(clean_text) <= 100 THEN '1-100'
                              WHEN length(clean_text) <= 300 THEN '101-300'
                              WHEN length(clean_text) <= 1000 THEN '301-1000' ELSE '1001+' END,
                         coalesce(year({REVIEW_TIMESTAMP})::VARCHAR, 'unknown')]) AS slice_name
          FROM scored_reviews WHERE split IN ('validation', 'test'))
    GROUP BY dimension, slice_name"""
