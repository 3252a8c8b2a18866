"""DuckDB SQL equivalents of the ``profiling`` queries."""

from ledgerscore.queries.shared_sql import FIELD_TYPES, FIELDS, LEDGER, union_sql

_NUMERIC = "amount, txn_value, country_code, pricing_strategy"
_CATEGORICAL = (
    "currency_code, provider_id, product_id, product_category, channel_id, fraud_result"
)

_SIZES = "SELECT *, abs(txn_value) AS x FROM payments WHERE isfinite(txn_value)"
_LOG_SIZES = f"SELECT ln(1 + x) AS x FROM ({_SIZES}) WHERE x > 0"
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3"

FIRST_PAYMENTS = f"""
WITH {LEDGER} SELECT row_number() OVER (ORDER BY row_seq)::INT AS row_no, {FIELDS} FROM ledger QUALIFY row_no <= 5"""

_FILLED_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS column_type, count(*) AS n_rows, "
    f"count({name}) FILTER ({f'NOT isnan({name})' if dtype == 'double' else 'true'}) AS n_filled FROM payments"
    for name, dtype in FIELD_TYPES.items()
)

MISSING_REPORT = f"""
SELECT column_name, column_type, n_filled, n_rows - n_filled AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_percent,
       row_number() OVER (ORDER BY n_filled, column_name)::INT AS rank_no
FROM ({_FILLED_COUNTS})"""

TABLE_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       (SELECT count(*) FROM ({_FILLED_COUNTS}) WHERE n_filled < n_rows) AS n_columns_with_gaps
FROM payments"""

DESCRIBE_NUMERIC = union_sql(
    f"""SELECT '@' AS column_name, count(*) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
        FROM (SELECT @::DOUBLE AS x FROM payments) WHERE isfinite(x)""",
    _NUMERIC,
)


def _histogram(series_sql: str) -> str:
    return f"""
WITH series AS ({series_sql}),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM series HAVING count(*) > 0),
bins AS (
    SELECT bin_no, low + (bin_no - 1) * ((high - low) / 50) AS bin_low,
           if(bin_no = 50, high, low + bin_no * ((high - low) / 50)) AS bin_high
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM span))
SELECT *, (SELECT count(*) FROM series WHERE x >= bin_low AND (x < bin_high OR bin_no = 50)) AS n_rows FROM bins"""


VALUE_HISTOGRAM = _histogram(_SIZES)

LOG_VALUE_HISTOGRAM = _histogram(_LOG_SIZES)

VALUE_DENSITY = f"""
WITH observed AS (SELECT 'value' AS series, x AS v FROM ({_SIZES}) UNION ALL SELECT 'log_value', x FROM ({_LOG_SIZES})),
shapes AS (
    SELECT series, min(v) AS low, max(v) AS high, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM observed GROUP BY series HAVING low < high),
points AS (
    SELECT *, low + point_no * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)),
curves AS (
    SELECT series, point_no, x, bandwidth, n * (high - low) / 50 AS scale,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM points JOIN observed USING (series) GROUP BY ALL)
SELECT series, point_no, x, bandwidth, if(height < 1e-30, 0, height) AS density, density * scale AS scaled_count
FROM curves"""

_FENCED = f"""
box AS (SELECT {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM ({_SIZES})),
fenced AS (SELECT * FROM ({_SIZES}), box)"""

VALUE_BOX_STATS = f"""
WITH {_FENCED}
SELECT count(*) AS n_values, min(q1) AS q1, min(q2) AS q2, min(q3) AS q3,
       min(least(x, q1)) FILTER (x >= low) AS low_whisker, max(greatest(x, q3)) FILTER (x <= high) AS high_whisker,
       count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
FROM fenced"""

VALUE_OUTLIERS = f"""
WITH {_FENCED}
SELECT row_seq, transaction_id, customer_id, x AS abs_value, if(x < low, 'low', 'high') AS side,
       if(x < low, low, high) AS fence
FROM fenced WHERE x < low OR x > high"""

CORRELATION_MATRIX = f"""
WITH {LEDGER},
timed AS (SELECT *, hour(start_time) AS txn_hour FROM ledger),
cells AS ({union_sql("SELECT row_seq, '@' AS name, @::DOUBLE AS x FROM timed", f"{_NUMERIC}, txn_hour, fraud_result")}),
names AS ({union_sql("SELECT '@' AS name", f"{_NUMERIC}, txn_hour, fraud_result")}),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
           CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_seq) WHERE isfinite(a.x) AND isfinite(b.x) GROUP BY 1, 2)
SELECT column_a, column_b, coalesce(n, 0) AS n_pairs, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b)
LEFT JOIN measured USING (column_a, column_b)"""

TOP_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY correlation DESC)::INT AS rank_no, column_a, column_b, correlation
FROM (SELECT * FROM ({CORRELATION_MATRIX}) WHERE column_a <= column_b AND correlation IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY round(correlation, 12) ORDER BY column_a, column_b) = 1)
QUALIFY rank_no <= 10"""

CATEGORY_COUNTS = union_sql(
    """SELECT '@' AS column_name, @::VARCHAR AS category, count(*) AS n_rows
       FROM payments WHERE @ IS NOT NULL GROUP BY @""",
    f"country_code, pricing_strategy, {_CATEGORICAL}",
)

CATEGORY_CARDINALITY = union_sql(
    "SELECT '@' AS column_name, count(DISTINCT @) AS n_distinct, n_distinct > 10 AS over_ten FROM payments",
    _CATEGORICAL,
)

TOP_CATEGORIES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category)::INT AS rank_no,
       category, n_rows
FROM ({CATEGORY_COUNTS}) WHERE column_name NOT IN ('country_code', 'pricing_strategy') QUALIFY rank_no <= 10"""

DAILY_VOLUME = f"""
WITH {LEDGER}
SELECT start_time::DATE AS txn_date, count(*) AS n_rows FROM ledger WHERE start_time IS NOT NULL GROUP BY 1"""

HOURLY_VOLUME = f"""
WITH {LEDGER}
SELECT hour(start_time)::INT AS txn_hour, count(*) AS n_rows FROM ledger WHERE start_time IS NOT NULL GROUP BY 1"""

WEEKDAY_VOLUME = f"""
WITH {LEDGER},
week AS (SELECT range::INT AS weekday_no, dayname(DATE '2024-01-01' + range::INT) AS weekday_name FROM range(7))
SELECT *, (SELECT count(*) FROM ledger WHERE dayname(start_time) = weekday_name) AS n_rows FROM week"""
