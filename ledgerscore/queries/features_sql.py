"""DuckDB SQL equivalents of the ``features`` queries."""

from ledgerscore.queries.shared_sql import (
    CATEGORICAL_FEATURES,
    CUSTOMER_FEATURES,
    EXPORT_RECORDS,
    NUMERIC_FEATURES,
    PASSTHROUGH_FEATURES,
    REQUEST_ITEMS,
    expand_template,
    union_sql,
    build_scoring_ctes,
    z_score_sql,
)

_EVERY_CATEGORY = union_sql("SELECT '@' AS feature", CATEGORICAL_FEATURES)


def _unpivot_categories_sql(source: str, keep: str) -> str:
    return union_sql(
        f"SELECT {keep}, '@' AS feature, @::VARCHAR AS category FROM {source}",
        CATEGORICAL_FEATURES,
    )


def _woe_sql(counts_sql: str) -> str:
    """Build SQL that adds class shares and ``woe`` to rows of ``feature``, ``n_risky`` and ``n_other``."""
    share_template = "(n_@ + if(n_risky = 0 OR n_other = 0, 0.5, 0))::DOUBLE / nullif(sum(n_@) OVER (PARTITION BY feature), 0)"
    share_exprs = expand_template(share_template + " AS @_share", "risky, other")
    return f"SELECT *, ln(risky_share / other_share) AS woe FROM (SELECT *, {share_exprs} FROM ({counts_sql}))"


_CLASS_COUNTS = "count(*) FILTER (is_high_risk = 1) AS n_risky, count(*) FILTER (is_high_risk = 0) AS n_other"

_EVIDENCE = f"""{CUSTOMER_FEATURES},
last_values AS ({_unpivot_categories_sql("features", "customer_id")}),
counts AS (
    SELECT feature, category, {_CLASS_COUNTS} FROM last_values JOIN risk_labels USING (customer_id) GROUP BY ALL),
evidence AS ({_woe_sql("FROM counts")})"""

_CODES = union_sql(
    """SELECT '@' AS feature, if(@ IS NULL, -1, row_number() OVER (ORDER BY @ NULLS LAST) - 1) AS code,
              @::VARCHAR AS category, count(*) AS n_customers FROM features GROUP BY @""",
    CATEGORICAL_FEATURES,
)


def _encode_categories_sql(values_sql: str, lookup_sql: str, encoded_expr: str) -> str:
    """Build SQL that encodes categories using a lookup table and pivots to one row per customer."""
    return f"""
    SELECT customer_id, {expand_template(f"min({encoded_expr}) FILTER (v.feature = '@') AS @", CATEGORICAL_FEATURES)}
    FROM ({values_sql}) v LEFT JOIN ({lookup_sql}) l ON v.feature = l.feature AND v.category IS NOT DISTINCT FROM l.category
    GROUP BY customer_id"""


CATEGORY_CODES = f"WITH {CUSTOMER_FEATURES} {_CODES}"

ENCODE_CATEGORY_CODES = f"""
WITH {CUSTOMER_FEATURES}, {EXPORT_RECORDS},
exported AS (
    SELECT * FROM records WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1)
{_encode_categories_sql(_unpivot_categories_sql("exported", "customer_id"), _CODES, "coalesce(code, -1)")}"""

WOE_TABLE = (
    f"WITH {_EVIDENCE} SELECT feature, category, n_risky, n_other, woe FROM evidence"
)

INFORMATION_VALUE = f"""
WITH {_EVIDENCE}
SELECT *, row_number() OVER (ORDER BY round(information_value, 9) DESC NULLS LAST, feature)::INT AS rank_no
FROM (SELECT feature, count(n_risky) AS n_categories, sum((risky_share - other_share) * woe) AS information_value
      FROM ({_EVERY_CATEGORY}) LEFT JOIN evidence USING (feature) GROUP BY feature)"""

WOE_ENCODE = f"""
WITH {_EVIDENCE}
SELECT * FROM ({_encode_categories_sql("FROM last_values", "FROM evidence", "coalesce(woe, 0)")})
LEFT JOIN risk_labels USING (customer_id)"""

MONOTONIC_BINS = f"""
WITH {CUSTOMER_FEATURES},
labelled AS (SELECT * FROM features JOIN risk_labels USING (customer_id)),
points AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS place
    FROM ({union_sql("SELECT '@' AS feature, round(@::DOUBLE, 6) AS x, is_high_risk FROM labelled", NUMERIC_FEATURES)})),
cuts AS (
    SELECT DISTINCT feature, k, x AS cut
    FROM (SELECT k, unnest(range(1, k + 1)) * ((SELECT count(*) FROM labelled) - 1) // k AS place
          FROM range(1, 21) t(k))
    JOIN points USING (place)),
bins AS (
    SELECT feature, k, min(x) AS min_value, max(x) AS max_value, {_CLASS_COUNTS}, n_risky / count(*) AS share
    FROM (SELECT *, unnest(range(1, 21)) AS k FROM points) p
    ASOF JOIN (SELECT feature AS cut_feature, k AS cut_k, cut FROM cuts)
        ON feature = cut_feature AND k = cut_k AND x <= cut
    GROUP BY feature, k, cut),
steps AS (
    SELECT *, row_number() OVER rising AS bin_no, share - lag(share) OVER rising AS step
    FROM bins WINDOW rising AS (PARTITION BY feature, k ORDER BY min_value)),
best AS (
    SELECT feature, max(k) AS k
    FROM (SELECT feature, k FROM steps GROUP BY ALL HAVING count(*) = 1 OR min(step) > 0 OR max(step) < 0) GROUP BY ALL)
SELECT feature, bin_no::INT AS bin_no, k::INT AS k, min_value, max_value, n_risky, n_other, woe
FROM ({_woe_sql("FROM steps JOIN best USING (feature, k)")})"""

SCALE_FEATURES = f"WITH {CUSTOMER_FEATURES} SELECT customer_id, {expand_template(z_score_sql('@') + ' AS @', NUMERIC_FEATURES)} FROM features"

APPLY_STORED_FEATURES = f"""
WITH {CUSTOMER_FEATURES}, {build_scoring_ctes()}
SELECT customer_id, {expand_template("min(input) FILTER (feature = '@') AS @", f"{NUMERIC_FEATURES}, {CATEGORICAL_FEATURES}, {PASSTHROUGH_FEATURES}")}
FROM inputs GROUP BY customer_id"""

UNSEEN_CATEGORY_REPORT = f"""
WITH {CUSTOMER_FEATURES}
SELECT feature, category, count(*) AS n_rows, min(start_time) AS first_seen,
       count(*) FILTER (row_seq IN (SELECT last_row_seq FROM features)) AS n_scored_customers
FROM ({_unpivot_categories_sql("usable", "row_seq, start_time")}) ANTI JOIN model_woe USING (feature, category)
WHERE category IS NOT NULL GROUP BY 1, 2"""

REQUEST_FEATURE_DRIFT = f"""
WITH {CUSTOMER_FEATURES}, {REQUEST_ITEMS},
live AS (SELECT * FROM accepted_items QUALIFY item_no = max(item_no) OVER (PARTITION BY request_id, customer_id)),
counts AS (
    SELECT feature, category, count(*) FILTER (NOT is_live) AS in_base, count(*) FILTER (is_live) AS in_live
    FROM ({_unpivot_categories_sql("features", "false AS is_live")}
          UNION ALL {_unpivot_categories_sql("live", "true")}) GROUP BY ALL),
shares AS (
    SELECT *, {expand_template("(in_@ + 0.5)::DOUBLE / sum(in_@ + 0.5) OVER (PARTITION BY feature) AS @_share", "base, live")}
    FROM counts)
SELECT feature, {expand_template("coalesce(sum(in_@), 0)::BIGINT AS n_@", "base, live")}, count(in_base) AS n_categories,
       CASE WHEN n_base > 0 AND n_live > 0
            THEN sum((live_share - base_share) * ln(live_share / base_share)) END AS stability_index
FROM ({_EVERY_CATEGORY}) LEFT JOIN shares USING (feature) GROUP BY feature"""
