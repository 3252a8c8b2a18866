"""Test queries on a small synthetic dataset against hand-calculated results."""

import math

import pytest

from ledgerscore.queries import (
    customers,
    evaluation,
    features,
    intake,
    profiling,
    scoring,
)
from ledgerscore.schema import FEATURES
from tests.builders import (
    HEADER,
    make_data_folder,
    make_export_line,
    make_item,
    with_row_seq,
    make_payment,
    make_request,
    collect_sorted_rows,
    utc,
)

LN2 = math.log(2)
LN3 = math.log(3)
LN5 = math.log(5)

# Four customers with valid payments, one payment with no amount, and one with no customer ID or timestamp.
PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "txn_value",
    "channel_id",
    "start_time",
)
PAYMENTS = [
    ("t1", "A", 1.0, 1.0, 2, "2024-01-01T00:00:00"),
    ("t1", "A", 1.0, 1.0, 2, "2024-01-01T00:00:00"),
    ("t2", "B", 2.0, 2.0, 10, "2024-01-31T23:59:59"),
    ("t2", "B", -3.0, 3.0, 10, "2024-02-20T00:00:00"),
    ("t3", "C", 0.0, None, 2, "2024-02-01T00:00:00"),
    ("t4", "D", 4.0, None, 2, "2024-01-22T00:00:00"),
    ("t5", "E", math.nan, None, None, "2024-01-01T05:00:00"),
    (None, None, 9.0, None, 7, None),
]
LABELS = {"A": 1, "B": 0, "C": 0, "D": 1}
LOGGED_PROBABILITIES = {"A": 0.9, "B": 0.1, "C": 0.6, "D": 0.6}
EXPORT_LINES = [
    make_export_line(customer_id="X", channel_id="10.0", amount=1, txn_value="NA"),
    make_export_line(customer_id="Y", channel_id=3, amount=2.5, txn_value="NA"),
    make_export_line(customer_id="Z", channel_id="web", amount=3, txn_value="NA"),
]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory, small_dir):
    """Create the data directory for the worked examples.

    The logistic model's log-odds equal the last amount. The forest predicts 0.3 if amount <= 1, otherwise 0.8.
    """
    node_columns = (
        "node_no",
        "is_leaf",
        "feature",
        "threshold",
        "left_no",
        "right_no",
        "risk_share",
    )
    nodes = [
        (0, False, "amount", 1.0, 1, 2, 0.5),
        (1, True, "", 0.0, -1, -1, 0.3),
        (2, True, "", 0.0, -1, -1, 0.8),
    ]
    common_fields = {
        "snapshot_time": utc("2024-02-01"),
        "frequency_centre": 1,
        "monetary_centre": 1,
    }
    stddevs = dict.fromkeys(
        ["recency_spread", "frequency_spread", "monetary_spread"], 1
    )
    return make_data_folder(
        tmp_path_factory.mktemp("worked"),
        small_dir,
        payments=with_row_seq(
            make_payment(**dict(zip(PAYMENT_COLUMNS, row))) for row in PAYMENTS
        )[::-1],
        payment_lines=[
            {"file_name": "a.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate([HEADER, *EXPORT_LINES], 1)
        ],
        score_requests=[
            make_request(1, [make_item(Amount=1, ChannelId=10)]),
            make_request(2, [make_item(Amount=2, ChannelId=10)]),
        ]
        * 2,
        risk_labels=[
            {"customer_id": name, "is_high_risk": label}
            for name, label in LABELS.items()
        ],
        run_predictions=[
            {"run_id": 1, "customer_id": name, "probability": value}
            for name, value in LOGGED_PROBABILITIES.items()
        ],
        model_features=[
            {
                "feature": name,
                "mean_value": 0,
                "spread": 1,
                "weight": int(name == "amount"),
            }
            for name in (*FEATURES, "intercept")
        ],
        model_woe=[{"feature": "channel_id", "category": "2", "woe": 0.5}],
        model_trees=[{"tree_no": 0, **dict(zip(node_columns, node))} for node in nodes],
        model_segments=[
            {
                "cluster_no": 0,
                "high_risk": False,
                "recency_centre": 0,
                **common_fields,
                **stddevs,
            },
            {
                "cluster_no": 1,
                "high_risk": True,
                "recency_centre": 20,
                **common_fields,
                **stddevs,
            },
        ],
    )


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


CHANNEL = "feature = 'channel_id'"
CHANNEL_COLUMN = "column_name = 'channel_id'"
FEBRUARY = utc("2024-02-01")
MARCH = utc("2024-03-01")

# The non-null transaction values 1, 1, 2 and 3 have a sample variance of 11/12.
BANDWIDTH = math.sqrt(11 / 12) * 4**-0.2
DENSITY_AT_ONE = sum(
    math.exp(-((dist / BANDWIDTH) ** 2) / 2) for dist in (0, 0, 1, 2)
) / (4 * BANDWIDTH * math.tau**0.5)

# Each case is (query, row filter, selected columns, expected rows).
EXAMPLES = [
    (
        intake.cleaning_loss_report,
        "true",
        "no_customer no_time no_amount n_rows row_percent n_customers n_lost_customers",
        [
            (False, False, False, 6, 75, 4, 0),
            (False, False, True, 1, 12.5, 1, 1),
            (True, True, False, 1, 12.5, 0, 0),
        ],
    ),
    (
        intake.repeated_payment_audit,
        "true",
        "*",
        [("t1", 2, 1, 1, 2, 1), ("t2", 2, 2, 3, 4, -3)],
    ),
    (
        intake.infer_export_schema,
        "field_no BETWEEN 11 AND 15",
        "field_no n_filled n_integer n_number n_time inferred_type",
        [
            (11, 3, 2, 2, 0, "string"),
            (12, 3, 2, 3, 0, "double"),
            (13, 0, 0, 0, 0, "string"),
            (14, 3, 0, 0, 3, "timestamp"),
            (15, 3, 3, 3, 0, "bigint"),
        ],
    ),
    (
        profiling.first_payments,
        "true",
        "row_no customer_id",
        [(1, "A"), (2, "A"), (3, "B"), (4, "B"), (5, "C")],
    ),
    (profiling.table_overview, "true", "*", [(8, 5, 6)]),
    (
        profiling.missing_report,
        "rank_no <= 3",
        "rank_no column_name n_missing missing_percent",
        [(1, "txn_value", 4, 50), (2, "amount", 1, 12.5), (3, "channel_id", 1, 12.5)],
    ),
    (
        profiling.value_density,
        "series = 'value' AND point_no = 0",
        "x bandwidth density",
        [(1, BANDWIDTH, DENSITY_AT_ONE)],
    ),
    (
        profiling.correlation_matrix,
        "column_a = 'amount' AND column_b IN ('txn_value', 'country_code')",
        "column_b n_pairs correlation",
        [("country_code", 7, None), ("txn_value", 4, -4.75 / math.sqrt(14.75 * 2.75))],
    ),
    (
        profiling.top_correlations,
        "true",
        "*",
        [
            (1, "amount", "amount", 1),
            (2, "amount", "txn_hour", 7 / math.sqrt(161 * 5)),
            (3, "txn_hour", "txn_value", 1 / math.sqrt(33)),
            (4, "amount", "txn_value", -4.75 / math.sqrt(14.75 * 2.75)),
        ],
    ),
    (
        profiling.category_counts,
        CHANNEL_COLUMN,
        "category n_rows",
        [("10", 2), ("2", 4), ("7", 1)],
    ),
    (
        profiling.category_cardinality,
        CHANNEL_COLUMN,
        "n_distinct over_ten",
        [(3, False)],
    ),
    (
        profiling.top_categories,
        CHANNEL_COLUMN,
        "rank_no category",
        [(1, "2"), (2, "10"), (3, "7")],
    ),
    (profiling.hourly_volume, "true", "*", [(0, 5), (5, 1), (23, 1)]),
    (
        profiling.weekday_volume,
        "true",
        "weekday_no n_rows",
        list(enumerate([4, 1, 1, 1, 0, 0, 0])),
    ),
    (features.category_codes, CHANNEL, "code category", [(0, "2"), (1, "10")]),
    (
        features.encode_category_codes,
        "true",
        "customer_id channel_id",
        [("X", 1), ("Y", -1)],
    ),
    # Channel 2 has two positives (high risk) and one negative. Channel 10 has one negative, so 0.5 is added per class.
    (
        features.information_value,
        CHANNEL,
        "information_value",
        [(0.5 * LN2 + 0.5 * LN3,)],
    ),
    # Three bins would split the amounts into {-3, 0}, {1} and {4}, and the last two would have the same event rate.
    (
        features.monotonic_bins,
        "feature = 'amount'",
        "bin_no k min_value max_value n_risky n_other woe",
        [(1, 2, -3, 0, 0, 2, -LN5), (2, 2, 1, 4, 2, 0, LN5)],
    ),
    (
        features.unseen_category_report,
        CHANNEL,
        "category n_rows first_seen n_scored_customers",
        [("10", 2, utc("2024-01-31T23:59:59"), 1)],
    ),
    (
        features.request_feature_drift,
        CHANNEL,
        "n_base n_live stability_index",
        [(4, 2, (0.7 - 1 / 6) * math.log(0.7 * 6 * (5 / 6) / 0.3))],
    ),
    (
        customers.rfm_monthly_backfill,
        "customer_id IN ('B', 'C')",
        "customer_id snapshot_time recency frequency monetary",
        [("B", FEBRUARY, 0, 1, 2), ("B", MARCH, 10, 2, 5), ("C", MARCH, 29, 1, 0)],
    ),
    # At the snapshot, D has a recency of 10 days and is equidistant from both centroids.
    (
        customers.segment_profile,
        "true",
        "cluster_no n_customers mean_recency is_stalest",
        [(0, 3, -3, False), (1, 1, 31, True)],
    ),
    (
        customers.segment_migration,
        "snapshot_time > '2024-02-15'",
        "from_cluster to_cluster n_customers",
        [(0, 0, 1), (0, 1, 1), (1, 1, 1), (None, 1, 1)],
    ),
    (
        customers.segment_backtest,
        "true",
        "cluster_no n_customers n_returned return_rate later_monetary",
        [(0, 2, 1, 0.5, 3), (1, 1, 0, 0, 0)],
    ),
    (
        evaluation.score_cutoff_table,
        "true",
        "credit_score n_customers n_accepted n_risky_accepted n_other_refused",
        [(355, 1, 4, 2, 0), (520, 2, 3, 1, 0), (795, 1, 1, 0, 1)],
    ),
    (
        evaluation.run_separation,
        "true",
        "gini ks_statistic ks_probability",
        [(0.75, 0.5, 0.1)],
    ),
    (
        evaluation.run_band_calibration,
        "true",
        "risk_category n_customers mean_probability risky_rate brier_score",
        [
            ("High Risk", 1, 0.9, 1, 0.01),
            ("Low Risk", 1, 0.1, 0, 0.01),
            ("Medium Risk", 2, 0.6, 0.5, 0.26),
        ],
    ),
    (
        scoring.score_reasons,
        "customer_id IN ('A', 'B') AND rank_no < 3",
        "*",
        [
            ("A", 1, "amount", 0.5),
            ("A", 2, "abs_amount", 0),
            ("B", 1, "abs_amount", 0),
            ("B", 2, "average_amount", 0),
        ],
    ),
    # The last amounts per customer in the ledger are 1, -3, 0 and 4, so the baseline mean is 0.5.
    (
        scoring.explain_request_scores,
        "rank_no < 3",
        "request_id rank_no feature contribution",
        [
            (1, 1, "amount", 0.5),
            (1, 2, "abs_amount", 0),
            (2, 1, "amount", 1.5),
            (2, 2, "abs_amount", 0),
        ],
    ),
    (
        scoring.risk_band_portfolio,
        "true",
        "risk_category n_rows n_customers monetary risk_weighted_monetary",
        [
            ("High Risk", 3, 2, 6, 2 * sigmoid(1) + 4 * sigmoid(4)),
            ("Low Risk", 2, 1, 5, 5 * sigmoid(-3)),
            ("Medium Risk", 1, 1, 0, 0),
        ],
    ),
    (
        scoring.compare_stored_models,
        "forest_band = 'Low Risk'",
        "logistic_band n_customers mean_difference",
        [
            ("High Risk", 1, 0.3 - sigmoid(1)),
            ("Low Risk", 1, 0.3 - sigmoid(-3)),
            ("Medium Risk", 1, -0.2),
        ],
    ),
    (
        scoring.answer_requests_forest,
        "true",
        "*",
        [(1, "ok", "A", 0.3, 685, "Low Risk"), (2, "ok", "A", 0.8, 410, "High Risk")],
    ),
    (
        scoring.attribute_forest_risk,
        "customer_id IN ('A', 'D')",
        "customer_id risk_probability base_probability amount txn_hour",
        [("A", 0.3, 0.5, -0.2, 0), ("D", 0.8, 0.5, 0.3, 0)],
    ),
    # The ledger scores are 309, 447, 575 and 823; the request scores are 447 and 365.
    (
        scoring.score_stability,
        "true",
        "score_low score_high n_base n_live live_share stability_index",
        [
            (300, 309, 1, 0, 1 / 8, 3 / 8 * LN5),
            (310, 447, 1, 2, 5 / 8, 3 / 8 * LN5),
            (448, 575, 1, 0, 1 / 8, 3 / 8 * LN5),
            (576, 850, 1, 0, 1 / 8, 3 / 8 * LN5),
        ],
    ),
]


@pytest.mark.parametrize(
    ("query", "rows", "columns", "expected"),
    EXAMPLES,
    ids=[case[0].__name__ for case in EXAMPLES],
)
def test_worked_example(spark, worked_dir, query, rows, columns, expected):
    def approx_if_numeric(value):
        return pytest.approx(value) if type(value) in (int, float) else value

    result = collect_sorted_rows(
        query(spark, worked_dir).filter(rows), *columns.split()
    )
    assert result == [tuple(map(approx_if_numeric, row)) for row in expected]
