"""Shared DuckDB CTEs and SQL expression builders for the ``*_sql`` modules.

They share no code with the Spark implementation and favour clarity over speed. Timestamps are timezone-naive UTC.
"""

FIELDS = (
    "transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, country_code, provider_id, "
    "product_id, product_category, channel_id, amount, txn_value, start_time, pricing_strategy, fraud_result"
)
WIRE_NAMES = (
    "TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId, "
    "ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult"
)
NUMERIC_FEATURES = "amount, abs_amount, txn_hour, txn_day, txn_month, total_amount, average_amount, txn_count, std_amount"
CATEGORICAL_FEATURES = (
    "product_id, product_category, channel_id, provider_id, pricing_strategy"
)
PASSTHROUGH_FEATURES = "country_code, fraud_result, txn_year"

FIELD_TYPES = {
    **dict.fromkeys(FIELDS.split(", "), "string"),
    **dict.fromkeys(
        [
            "country_code",
            "provider_id",
            "channel_id",
            "pricing_strategy",
            "fraud_result",
        ],
        "bigint",
    ),
    **dict.fromkeys(["amount", "txn_value"], "double"),
    "start_time": "timestamp",
}


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """Repeat a template for each name in a comma-separated list, substituting the name for ``@``."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def union_sql(template: str, names: str) -> str:
    """Build a ``UNION ALL`` with one ``SELECT`` per name."""
    return expand_template(template, names, " UNION ALL ")


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null for invalid input."""
    pattern = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def integer(text: str) -> str:
    """Return SQL that parses a string as a bigint, yielding null unless it is a whole number."""
    return (
        f"CASE WHEN ({number(text)}) % 1 = 0 THEN try_cast(trim({text}) AS BIGINT) END"
    )


def time(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, yielding null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    has_zone = rf"{text} ~ '.*(Z|[+-]\d\d:\d\d)'"
    suffix = f"CASE WHEN length({text}) = 10 THEN 'T00:00:00Z' WHEN {has_zone} THEN '' ELSE 'Z' END"
    timestamp = f"make_timestamp(epoch_us(try_cast({text} || {suffix} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {timestamp} END"


def cast_sql(text: str, data_type: str) -> str:
    """Return SQL that parses a string as the given data type."""
    return {"string": str, "bigint": integer, "double": number, "timestamp": time}[
        data_type
    ](text)


def risk_band_sql(probability: str) -> str:
    """Return SQL that maps a probability to its risk band."""
    return f"""CASE WHEN {probability} > 0.6::DOUBLE THEN 'High Risk'
                    WHEN {probability} > 0.3::DOUBLE THEN 'Medium Risk'
                    WHEN {probability} IS NOT NULL THEN 'Low Risk' END"""


def score(probability: str) -> str:
    """Return SQL that converts a probability to a credit score."""
    return f"if({probability} IS NULL, NULL, greatest(300, least(850, trunc(850 - 550 * {probability})))::INT)"


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def z_score_sql(value: str) -> str:
    """Return SQL for a value's z-score over all rows."""
    return f"""CASE WHEN min({value}) OVER () = max({value}) OVER () THEN 0
                    ELSE ({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER () END"""


def build_features_cte(source: str, keys: str = "customer_id") -> str:
    """Build the ``features`` CTE, which computes the 17 features per key from the usable payments in ``source``."""
    return f"""
    features AS (
        SELECT {keys}, amount, abs(amount) AS abs_amount, hour(start_time) AS txn_hour, day(start_time) AS txn_day,
               month(start_time) AS txn_month, sum(amount) OVER own AS total_amount,
               avg(amount) OVER own AS average_amount, count(*) OVER own AS txn_count,
               coalesce(stddev_samp(amount) OVER own, 0) AS std_amount, {CATEGORICAL_FEATURES},
               coalesce(country_code, 0) AS country_code, coalesce(fraud_result, 0) AS fraud_result,
               year(start_time) AS txn_year, row_seq AS last_row_seq
        FROM {source}
        WINDOW own AS (PARTITION BY {keys})
        QUALIFY row_seq = max(row_seq) OVER own)"""


def build_scoring_ctes(keys: str = "customer_id") -> str:
    """Build the CTEs ``inputs`` (one row per key and feature) and ``logistic`` (one row per key) from ``features``."""
    numeric_sql = union_sql(
        f"SELECT {keys}, '@' AS feature, @::DOUBLE AS x FROM features",
        f"{NUMERIC_FEATURES}, {PASSTHROUGH_FEATURES}",
    )
    categorical_sql = union_sql(
        f"SELECT {keys}, '@' AS feature, @::VARCHAR AS category FROM features",
        CATEGORICAL_FEATURES,
    )
    return f"""
    inputs AS (
        SELECT {keys}, feature, weight, (x - mean_value) / spread AS input
        FROM ({numeric_sql} UNION ALL
              SELECT {keys}, feature, coalesce(woe, 0)
              FROM ({categorical_sql}) LEFT JOIN model_woe USING (feature, category))
        JOIN model_features USING (feature)),
    logistic AS (
        SELECT {keys}, 1 / (1 + exp(-(sum(weight * input) + any_value(intercept)))) AS risk_probability
        FROM inputs, (SELECT weight AS intercept FROM model_features WHERE feature = 'intercept')
        GROUP BY {keys})"""


SCORE_COLUMNS = f"risk_probability, {score('risk_probability')} AS credit_score, {risk_band_sql('risk_probability')} AS risk_category"

LEDGER = "ledger AS (SELECT * REPLACE (make_timestamp(epoch_us(start_time)) AS start_time) FROM payments)"

USABLE_PAYMENTS = f"""{LEDGER},
    usable AS (
        SELECT * REPLACE (abs(amount) AS txn_value) FROM ledger
        WHERE customer_id IS NOT NULL AND start_time IS NOT NULL AND isfinite(amount))"""

CUSTOMER_FEATURES = f"{USABLE_PAYMENTS}, {build_features_cte('usable')}"

_CSV_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'
_NON_STRING_FIELDS = ", ".join(
    name for name, data_type in FIELD_TYPES.items() if data_type != "string"
)
_CSV_FIELD_CASTS = ", ".join(
    f"texts[{position}] AS {name}_text, {cast_sql(f'texts[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1)
)


def build_records_cte(lines: str) -> str:
    """Build the ``records`` CTE, which parses export lines into typed fields and a rejection reason."""
    return f"""
    split_lines AS (
        SELECT *, regexp_full_match(line_text, '({_CSV_FIELD})(,({_CSV_FIELD})){{0,15}}') AS fits,
               [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                FOR raw IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD})', 1)] AS unquoted
        FROM {lines}
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND line_text <> ''),
    text_records AS (
        SELECT *, [CASE WHEN NOT list_contains(
                        ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                         'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field)
                   THEN field END
                   FOR field IN unquoted] AS texts
        FROM split_lines),
    records AS (
        SELECT *, CASE {expand_template("WHEN @_text IS NOT NULL AND @ IS NULL THEN '@'", _NON_STRING_FIELDS, " ")} END AS unreadable,
               CASE {expand_template("WHEN @ IS NULL THEN '@'", "customer_id, amount, start_time", " ")} END AS absent,
               CASE WHEN NOT fits THEN 'bad_shape' WHEN unreadable IS NOT NULL THEN 'bad_value'
                    WHEN absent IS NOT NULL THEN 'incomplete' END AS reason
        FROM (SELECT file_name, line_no, line_text, fits, {_CSV_FIELD_CASTS} FROM text_records))"""


EXPORT_RECORDS = build_records_cte("payment_lines")

# Lines containing only spaces and tabs are skipped when reading files, but not when reading the archive.
FILE_RECORDS = build_records_cte(
    r"(SELECT * REPLACE (regexp_replace(line_text, '^[ \t]+$', '') AS line_text) FROM payment_lines)"
)


def _cast_json_field_sql(json_key: str, data_type: str) -> str:
    allowed_types = (
        "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'"
        if data_type in ("bigint", "double")
        else "'VARCHAR'"
    )
    text = f"json_extract_string(item, '$.{json_key}')"
    return f"CASE WHEN json_type(item, '$.{json_key}') IN ({allowed_types}) THEN {cast_sql(text, data_type)} END"


_JSON_FIELD_CASTS = ", ".join(
    f"{_cast_json_field_sql(json_key, data_type)} AS {name}"
    for json_key, (name, data_type) in zip(WIRE_NAMES.split(", "), FIELD_TYPES.items())
)

# ``items`` holds the typed items of all requests, and ``verdicts`` holds each request's validation status.
REQUEST_ITEMS = f"""
    listed AS (
        SELECT *, CASE WHEN json_type(document, '$.transactions') = 'ARRAY'
                       THEN json_extract(document, '$.transactions[*]') END AS item_list
        FROM (SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at, payload,
                     CASE WHEN json_valid(payload) THEN payload END AS document
              FROM score_requests)),
    items AS (
        SELECT *, {_JSON_FIELD_CASTS}
        FROM (SELECT request_id, received_at, unnest(item_list) AS item,
                     (generate_subscripts(item_list, 1) - 1)::INT AS item_no FROM listed)),
    verdicts AS (
        SELECT request_id, received_at, payload, len(item_list) AS n_items,
               CASE WHEN item_list IS NOT NULL THEN coalesce(n_bad, 0) END AS n_bad_items,
               CASE WHEN item_list IS NULL THEN 'malformed' WHEN n_items = 0 THEN 'empty'
                    WHEN n_bad > 0 THEN 'invalid' ELSE 'ok' END AS status
        FROM listed LEFT JOIN (SELECT request_id, count(*) AS n_bad FROM items
                               WHERE {expand_template("@ IS NULL", FIELDS, " OR ")} GROUP BY request_id) USING (request_id)),
    accepted_items AS (
        SELECT *, item_no AS row_seq FROM items
        WHERE request_id IN (SELECT request_id FROM verdicts WHERE status = 'ok'))"""

REQUEST_SCORES = f"""{REQUEST_ITEMS},
    {build_features_cte("accepted_items", "request_id, customer_id")},
    {build_scoring_ctes("request_id, customer_id")}"""
