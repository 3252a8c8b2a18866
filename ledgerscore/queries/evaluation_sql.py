"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from ledgerscore.queries.shared_sql import risk_band_sql, score

_JUDGED = """
judged AS (
    SELECT DISTINCT run_id, customer_id, probability, is_high_risk = 1 AS risky
    FROM run_predictions JOIN risk_labels USING (customer_id) WHERE isfinite(probability))"""

CLASSIFICATION_METRICS = f"""
WITH {_JUDGED}
SELECT run_id,
       count(*) FILTER (probability > 0.5 AND risky) AS true_pos,
       count(*) FILTER (probability > 0.5 AND NOT risky) AS false_pos,
       count(*) FILTER (probability <= 0.5 AND risky) AS false_neg,
       count(*) FILTER (probability <= 0.5 AND NOT risky) AS true_neg,
       (true_pos + true_neg) / count(*) AS accuracy,
       if(true_pos = 0, 0, true_pos / (true_pos + false_pos)) AS precision_score,
       if(true_pos = 0, 0, true_pos / (true_pos + false_neg)) AS recall_score,
       if(true_pos = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
FROM judged GROUP BY run_id"""

# Compute ROC-AUC from the ranks of high-risk customers (Mann-Whitney U), averaging tied ranks.
RUN_ROC_AUC = f"""
WITH {_JUDGED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY probability)
              + (count(*) OVER (PARTITION BY run_id, probability) - 1) / 2 AS mean_rank
    FROM judged)
SELECT run_id, count(*) FILTER (risky) AS n_risky, count(*) FILTER (NOT risky) AS n_other,
       (sum(mean_rank) FILTER (risky) - n_risky * (n_risky + 1) / 2) / nullif(n_risky * n_other, 0) AS roc_auc
FROM ranked GROUP BY run_id"""

RUN_SEPARATION = f"""
WITH {_JUDGED},
gaps AS (
    SELECT run_id, probability, roc_auc,
           abs(count(*) FILTER (NOT risky) OVER so_far * n_risky - count(*) FILTER (risky) OVER so_far * n_other)
           / nullif(n_risky * n_other, 0) AS gap
    FROM judged JOIN ({RUN_ROC_AUC}) USING (run_id) WINDOW so_far AS (PARTITION BY run_id ORDER BY probability))
SELECT run_id, 2 * roc_auc - 1 AS gini, gap AS ks_statistic, if(gap IS NULL, NULL, probability) AS ks_probability
FROM gaps QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY gap DESC, probability) = 1"""

RUN_BAND_CALIBRATION = f"""
WITH {_JUDGED}
SELECT run_id, {risk_band_sql("probability")} AS risk_category, count(*) AS n_customers, avg(clamped) AS mean_probability,
       avg(risky::INT) AS risky_rate, avg(pow(clamped - risky::INT, 2)) AS brier_score
FROM (SELECT *, greatest(0, least(1, probability)) AS clamped FROM judged) GROUP BY 1, 2"""

SCORE_CUTOFF_TABLE = f"""
WITH {_JUDGED},
scored AS (SELECT run_id, risky, {score("probability")} AS score, count(*) AS n FROM judged GROUP BY ALL)
SELECT run_id, credit_score, sum(n) FILTER (score = credit_score)::BIGINT AS n_customers,
       sum(n) FILTER (score >= credit_score)::BIGINT AS n_accepted,
       sum(if(score >= credit_score AND risky, n, 0))::BIGINT AS n_risky_accepted,
       sum(if(score < credit_score AND NOT risky, n, 0))::BIGINT AS n_other_refused,
       n_accepted / sum(n) AS accept_rate, n_risky_accepted / n_accepted AS risky_rate
FROM (SELECT DISTINCT run_id, score AS credit_score FROM scored) JOIN scored USING (run_id) GROUP BY 1, 2"""

REGISTER_ACCEPTED_MODELS = f"""
SELECT run_id, model_family, penalty, c_value, n_trees, max_depth, coalesce(n_risky + n_other, 0) AS n_test,
       roc_auc, accepted,
       CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted ORDER BY started_at, run_id)::INT END
           AS model_version,
       accepted AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, started_at, run_id) = 1 AS is_best
FROM (SELECT *, coalesce(roc_auc > 0.65::DOUBLE, false) AS accepted
      FROM training_runs LEFT JOIN ({RUN_ROC_AUC}) USING (run_id))"""
