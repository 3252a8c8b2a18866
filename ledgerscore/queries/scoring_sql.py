"""DuckDB SQL equivalents of the ``scoring`` queries."""

from ledgerscore.queries.evaluation_sql import REGISTER_ACCEPTED_MODELS
from ledgerscore.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    NUMERIC_FEATURES,
    PASSTHROUGH_FEATURES,
    REQUEST_SCORES,
    SCORE_COLUMNS,
    risk_band_sql,
    expand_template,
    build_scoring_ctes,
)

_LOGISTIC = f"{CUSTOMER_FEATURES}, {build_scoring_ctes()}"


def _forest_sql(keys: str) -> str:
    return f"""
forest AS (
    WITH RECURSIVE walk AS (
        SELECT {keys}, tree_no, node_no FROM features, model_trees WHERE node_no = 0
        UNION ALL
        SELECT {keys}, tree_no, if(input <= threshold, left_no, right_no)
        FROM walk JOIN model_trees USING (tree_no, node_no) JOIN inputs USING ({keys}, feature) WHERE NOT is_leaf)
    SELECT {keys}, avg(risk_share) AS risk_probability
    FROM walk JOIN model_trees USING (tree_no, node_no) WHERE is_leaf GROUP BY {keys})"""


def _responses_sql(model: str) -> str:
    return f"""
WITH {REQUEST_SCORES}, {_forest_sql("request_id, customer_id")},
answered AS (SELECT request_id, arg_min(customer_id, last_row_seq) AS customer_id FROM features GROUP BY request_id)
SELECT request_id, status, customer_id, {SCORE_COLUMNS}
FROM verdicts LEFT JOIN answered USING (request_id) LEFT JOIN {model} USING (request_id, customer_id)"""


_BOTH_MODELS = f"{_LOGISTIC}, {_forest_sql('customer_id')}"

SCORE_CUSTOMERS = f"WITH {_LOGISTIC} SELECT customer_id, {SCORE_COLUMNS} FROM logistic"

SCORE_CUSTOMERS_FOREST = (
    f"WITH {_BOTH_MODELS} SELECT customer_id, {SCORE_COLUMNS} FROM forest"
)

_BY_VERSION = f"""{_LOGISTIC},
versions AS (SELECT model_version, run_id, model_family FROM ({REGISTER_ACCEPTED_MODELS}) WHERE accepted),
by_version AS (
    WITH RECURSIVE walk AS (
        SELECT customer_id, run_id, tree_no, node_no FROM features, run_trees JOIN versions USING (run_id)
        WHERE node_no = 0 AND model_family = 'random_forest'
        UNION ALL
        SELECT customer_id, run_id, tree_no, if(input <= threshold, left_no, right_no)
        FROM walk JOIN run_trees USING (run_id, tree_no, node_no) JOIN inputs USING (customer_id, feature))
    SELECT customer_id, run_id, avg(risk_share) AS risk_probability
    FROM walk JOIN run_trees USING (run_id, tree_no, node_no) WHERE is_leaf GROUP BY ALL
    UNION ALL
    SELECT customer_id, run_id, 1 / (1 + exp(-sum(weight * input)))
    FROM (SELECT customer_id, feature, input FROM inputs UNION ALL SELECT customer_id, 'intercept', 1 FROM features)
    JOIN run_weights USING (feature) JOIN versions USING (run_id)
    WHERE model_family = 'logistic_regression' GROUP BY ALL)"""

SCORE_REGISTERED_MODEL = f"""
WITH {_BY_VERSION}
SELECT customer_id, model_version, run_id, model_family, {SCORE_COLUMNS}
FROM by_version JOIN versions USING (run_id) WHERE model_version = 1"""

REVIEW_REGISTERED_VERSIONS = f"""
WITH {_BY_VERSION},
banded AS (
    SELECT *, round(risk_probability, 12) AS rounded,
           (risk_probability > 0.3::DOUBLE)::INT + (risk_probability > 0.6::DOUBLE)::INT AS band
    FROM versions LEFT JOIN by_version USING (run_id) LEFT JOIN risk_labels USING (customer_id)),
ranked AS (
    SELECT *, band - max(band) FILTER (model_version = 1) OVER (PARTITION BY customer_id) AS shift,
           rank() OVER (PARTITION BY run_id, is_high_risk IS NULL ORDER BY rounded)
           + (count(*) OVER (PARTITION BY run_id, is_high_risk IS NULL, rounded) - 1) / 2 AS mean_rank
    FROM banded),
totals AS (
    SELECT model_version, run_id, model_family, count(customer_id) AS n_customers, count(is_high_risk) AS n_labelled,
           sum(is_high_risk) AS n_risky, count(*) FILTER (shift > 0) AS n_riskier,
           count(*) FILTER (shift < 0) AS n_safer,
           (sum(mean_rank * is_high_risk) - n_risky * (n_risky + 1) / 2) / nullif(n_risky * (n_labelled - n_risky), 0)
               AS roc_auc
    FROM ranked GROUP BY 1, 2, 3)
SELECT model_version, run_id, model_family, n_customers, n_labelled, roc_auc,
       coalesce(roc_auc > 0.65::DOUBLE, false) AS passes,
       passes AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_version) = 1 AS is_best, n_riskier, n_safer
FROM totals"""

_FEATURES = f"{NUMERIC_FEATURES}, {CATEGORICAL_FEATURES}, {PASSTHROUGH_FEATURES}"

ATTRIBUTE_FOREST_RISK = f"""
WITH RECURSIVE {_LOGISTIC},
walk AS (
    SELECT customer_id, tree_no, node_no, 'base' AS cause, 0::DOUBLE AS share_before
    FROM features, model_trees WHERE node_no = 0
    UNION ALL
    SELECT customer_id, tree_no, if(input <= threshold, left_no, right_no), feature, risk_share
    FROM walk JOIN model_trees USING (tree_no, node_no) JOIN inputs USING (customer_id, feature)),
credits AS (
    SELECT customer_id, cause, (risk_share - share_before) / (SELECT count(DISTINCT tree_no) FROM model_trees) AS credit
    FROM walk JOIN model_trees USING (tree_no, node_no))
SELECT customer_id, sum(credit) AS risk_probability, sum(credit) FILTER (cause = 'base') AS base_probability,
       {expand_template("sum(if(cause = '@', credit, 0)) AS @", _FEATURES)}
FROM credits GROUP BY customer_id"""

SCORE_STABILITY = f"""
WITH base AS (
    SELECT credit_score, row_number() OVER (ORDER BY credit_score) - 1 AS place, count(*) OVER () AS n
    FROM ({SCORE_CUSTOMERS})),
live AS (WITH {REQUEST_SCORES} SELECT {SCORE_COLUMNS} FROM logistic),
bins AS (
    SELECT row_number() OVER rising::INT AS bin_no, lag(score_high + 1, 1, 300) OVER rising AS score_low, score_high
    FROM (SELECT 850 AS score_high
          UNION SELECT credit_score FROM base, range(1, 10) AS deciles(i) WHERE place = i * (n - 1) // 10)
    WINDOW rising AS (ORDER BY score_high)),
counted AS (
    SELECT *,
           {expand_template("(SELECT count(*) FROM @ WHERE credit_score BETWEEN score_low AND score_high) AS n_@", "base, live")}
    FROM bins WHERE EXISTS (FROM base) AND EXISTS (FROM live)),
shares AS (
    SELECT *, {expand_template("(n_@ + 0.5) / (sum(n_@) OVER () + count(*) OVER () / 2) AS @_share", "base, live")} FROM counted)
SELECT *, (live_share - base_share) * ln(live_share / base_share) AS contribution,
       sum(contribution) OVER () AS stability_index
FROM shares"""

ANSWER_REQUESTS = _responses_sql("logistic")

ANSWER_REQUESTS_FOREST = _responses_sql("forest")

COMPARE_STORED_MODELS = f"""
WITH {_BOTH_MODELS},
bands AS (SELECT unnest(['Low Risk', 'Medium Risk', 'High Risk']) AS name),
compared AS (
    SELECT {risk_band_sql("logistic.risk_probability")} AS logistic_band, {risk_band_sql("forest.risk_probability")} AS forest_band,
           forest.risk_probability - logistic.risk_probability AS difference
    FROM logistic JOIN forest USING (customer_id))
SELECT logistic_band, forest_band, count(difference) AS n_customers, avg(difference) AS mean_difference
FROM (SELECT a.name AS logistic_band, b.name AS forest_band FROM bands a, bands b)
LEFT JOIN compared USING (logistic_band, forest_band) GROUP BY 1, 2"""

SCORE_REASONS = f"""
WITH {_LOGISTIC}
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY round(contribution, 9) DESC, feature)::INT AS rank_no,
       feature, contribution
FROM (SELECT *, weight * (input - favg(input) OVER (PARTITION BY feature)) AS contribution FROM inputs)
QUALIFY rank_no <= 3"""

EXPLAIN_REQUEST_SCORES = f"""
WITH peers AS (WITH {_LOGISTIC} SELECT feature, favg(input) AS usual FROM inputs GROUP BY feature),
applicants AS (WITH {REQUEST_SCORES} FROM inputs)
SELECT request_id, customer_id, row_number() OVER falling::INT AS rank_no, feature, contribution
FROM (SELECT *, weight * (input - coalesce(usual, 0)) AS contribution FROM applicants LEFT JOIN peers USING (feature))
WINDOW falling AS (PARTITION BY request_id, customer_id ORDER BY round(contribution, 9) DESC, feature)
QUALIFY rank_no <= 3"""

RISK_BAND_PORTFOLIO = f"""
WITH {_LOGISTIC}
SELECT {risk_band_sql("risk_probability")} AS risk_category, product_category, count(*) AS n_rows,
       count(DISTINCT customer_id) AS n_customers, sum(abs(amount)) AS monetary,
       sum(abs(amount) * risk_probability) AS risk_weighted_monetary
FROM usable JOIN logistic USING (customer_id) GROUP BY 1, 2"""

PUBLISH_CREDIT_SCORES = f"""
SELECT run_id, customer_id, {SCORE_COLUMNS}
FROM (SELECT DISTINCT run_id, customer_id, CASE WHEN isfinite(probability) THEN probability END AS risk_probability
      FROM run_predictions)"""

UPSERT_CURRENT_SCORES = f"""
SELECT customer_id, run_id, make_timestamp(epoch_us(started_at)) AS started_at, {SCORE_COLUMNS}
FROM (SELECT *, probability AS risk_probability FROM run_predictions JOIN training_runs USING (run_id)
      WHERE isfinite(probability)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC, run_id DESC) = 1)"""
