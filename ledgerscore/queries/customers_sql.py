"""DuckDB SQL equivalents of the ``customers`` queries."""

from ledgerscore.queries.shared_sql import (
    CUSTOMER_FEATURES,
    FIELDS,
    USABLE_PAYMENTS,
    days_between_sql,
    expand_template,
    z_score_sql,
)

_RFM = "recency, frequency, monetary"
_AMOUNT_STATS = "total_amount, average_amount, txn_count, std_amount"
_RECENCY = days_between_sql("max(start_time)", "snapshot_time")
_RFM_AGGREGATES = (
    f"{_RECENCY} AS recency, count(*) AS frequency, sum(abs(amount)) AS monetary"
)
_STORED_SNAPSHOT = "(SELECT make_timestamp(epoch_us(min(snapshot_time))) AS snapshot_time FROM model_segments)"


def _nearest_segment_sql(source: str, keys: str) -> str:
    squared_distance = expand_template("pow((@ - @_centre) / @_spread, 2)", _RFM, " + ")
    return f"""
    SELECT points.*, cluster_no, high_risk
    FROM ({source}) points, (SELECT * EXCLUDE (snapshot_time) FROM model_segments)
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {squared_distance}, cluster_no) = 1"""


CUSTOMER_RFM = f"""
WITH {USABLE_PAYMENTS}
SELECT customer_id, snapshot_time, {_RFM_AGGREGATES}
FROM usable, (SELECT max(start_time) + INTERVAL 24 HOURS AS snapshot_time FROM usable) GROUP BY 1, 2"""

SCALE_RFM = f"SELECT customer_id, {expand_template(z_score_sql('@') + ' AS @_z', _RFM)} FROM ({CUSTOMER_RFM})"

RFM_MONTHLY_BACKFILL = f"""
WITH {USABLE_PAYMENTS},
snapshots AS (SELECT DISTINCT date_trunc('month', start_time) + INTERVAL 1 MONTH AS snapshot_time FROM usable)
SELECT snapshot_time, customer_id, {_RFM_AGGREGATES}
FROM usable JOIN snapshots ON start_time < snapshot_time GROUP BY 1, 2"""

CUSTOMER_AMOUNT_STATS = (
    f"WITH {CUSTOMER_FEATURES} SELECT customer_id, {_AMOUNT_STATS} FROM features"
)

LAST_PAYMENT_PER_CUSTOMER = f"""
WITH {USABLE_PAYMENTS}
SELECT row_seq, {FIELDS}, start_time = max(start_time) OVER own AS is_latest
FROM usable WINDOW own AS (PARTITION BY customer_id) QUALIFY row_seq = max(row_seq) OVER own"""

ENRICH_PAYMENTS = f"""
WITH {CUSTOMER_FEATURES}
SELECT row_seq, customer_id, usable.amount, {expand_template("@(start_time)::INT AS txn_@", "hour, day, month, year")},
       start_time::DATE AS txn_date, dayname(start_time) AS weekday_name, {_AMOUNT_STATS}, is_high_risk
FROM usable JOIN features USING (customer_id) LEFT JOIN risk_labels USING (customer_id)"""

_AT_STORED_SNAPSHOT = (
    f"SELECT customer_id, {_RFM_AGGREGATES} FROM usable, {_STORED_SNAPSHOT}"
)

ASSIGN_SEGMENTS = f"""
WITH {USABLE_PAYMENTS}
SELECT customer_id, {_RFM}, cluster_no, high_risk::INT AS is_high_risk
FROM ({_nearest_segment_sql(f"{_AT_STORED_SNAPSHOT} GROUP BY customer_id, snapshot_time", "customer_id")})"""

SEGMENT_PROFILE = f"""
SELECT *, n_customers > 0 AND row_number() OVER (ORDER BY mean_recency DESC NULLS LAST, cluster_no) = 1 AS is_stalest
FROM (SELECT cluster_no, high_risk, count(customer_id) AS n_customers, {expand_template("avg(@) AS mean_@", _RFM)}
      FROM model_segments LEFT JOIN ({ASSIGN_SEGMENTS}) USING (cluster_no) GROUP BY 1, 2)"""

SEGMENT_MIGRATION = f"""
SELECT snapshot_time, from_cluster, cluster_no AS to_cluster, count(*) AS n_customers
FROM (SELECT *, lag(cluster_no) OVER (PARTITION BY customer_id ORDER BY snapshot_time) AS from_cluster
      FROM ({_nearest_segment_sql(RFM_MONTHLY_BACKFILL, "snapshot_time, customer_id")}))
GROUP BY ALL"""

_BEFORE_STORED_SNAPSHOT = f"{_AT_STORED_SNAPSHOT} WHERE start_time < snapshot_time GROUP BY customer_id, snapshot_time"

SEGMENT_BACKTEST = f"""
WITH {USABLE_PAYMENTS},
placed AS ({_nearest_segment_sql(_BEFORE_STORED_SNAPSHOT, "customer_id")}),
later AS (
    SELECT customer_id, sum(abs(amount)) AS spent FROM usable, {_STORED_SNAPSHOT}
    WHERE start_time >= snapshot_time GROUP BY 1)
SELECT cluster_no, high_risk, count(customer_id) AS n_customers, count(spent) AS n_returned,
       n_returned / nullif(n_customers, 0) AS return_rate, coalesce(sum(spent), 0) AS later_monetary
FROM model_segments LEFT JOIN placed USING (cluster_no, high_risk) LEFT JOIN later USING (customer_id) GROUP BY 1, 2"""
