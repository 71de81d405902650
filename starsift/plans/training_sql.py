"""SQL equivalents of the ``plans.training`` results that do not require model fitting."""

from starsift.plans.shared_sql import ALL_TEXTS, class_name, compute_class_scores

SCORE_FROM_WEIGHTS = f"""
    SELECT review_id, class_no AS sentiment_value, {class_name("class_no")} AS predicted_sentiment,
           e0 / (e0 + e1 + e2) AS p_negatif, e1 / (e0 + e1 + e2) AS p_neutre, e2 / (e0 + e1 + e2) AS p_positif
    FROM (SELECT *, greatest(t0, t1, t2) AS top, exp(t0 - top) AS e0, exp(t1 - top) AS e1, exp(t2 - top) AS e2
          FROM ({compute_class_scores(ALL_TEXTS)}))"""
