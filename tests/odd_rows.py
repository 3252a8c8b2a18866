"""Edge-case rows for every input table. All data is synthetic, and much of it is deliberately malformed."""

import json
import math
import random
from datetime import timedelta

from tests.builders import (
    HEADER,
    make_export_line,
    make_item,
    with_row_seq,
    make_payment,
    make_request,
    utc,
)

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

# The full-width letter sorts before the emoji by code point, but after it by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "bus_fare",
    "Bus_fare",
    "bus_fare ",
    "caf\u00e9",
    "cafe\u0301",
    "\uff57",
    "\U0001f3ab",
]
TEXTS += ['it\'s \\ "quoted", ${x}', "long" * 800]

CUSTOMERS = [
    "",
    " ",
    "a",
    "A",
    "A ",
    "\u00e9",
    "e\u0301",
    *(f"c{i}" for i in range(40)),
]


def make_tables():
    return {
        "payments": payments(),
        "payment_lines": payment_lines(),
        "score_requests": score_requests(),
        "risk_labels": risk_labels(),
        "run_predictions": run_predictions(),
        "training_runs": training_runs(),
        "run_trees": run_trees(),
    }


def make_learnable_tables():
    """Build tables of the edge-case customers plus 400 whose label mostly reflects inactivity and correlates with channel."""
    rng = random.Random(4)
    rows, labels = [], []
    for customer_index in range(400):
        is_inactive = rng.random() < 0.35
        is_high_risk = is_inactive != (rng.random() < 0.05)
        labels.append(
            {"customer_id": f"p{customer_index}", "is_high_risk": int(is_high_risk)}
        )
        rows += [
            make_payment(
                row_seq=10_000 + 10 * customer_index + payment_index,
                customer_id=f"p{customer_index}",
                amount=rng.randint(-500, 5000),
                channel_id=rng.choice(
                    [1, 2, 2, 2, 3] if is_high_risk else [1, 1, 2, 3, 3]
                ),
                start_time=utc("2024-01-01" if is_inactive else "2024-05-01")
                + timedelta(hours=rng.randrange(1400)),
            )
            for payment_index in range(rng.randint(1, 4))
        ]
    return {"payments": payments() + rows, "risk_labels": risk_labels() + labels}


def payments():
    rng = random.Random(1)
    months = ["2023-11", "2024-01", "2024-02", "2024-06"]
    rows = [
        make_payment(
            transaction_id=rng.choice(
                [None, "tx-common", *(f"tx-{rng.randrange(900)}" for _ in range(4))]
            ),
            customer_id=rng.choice(
                ["busy", rng.choice([None, *CUSTOMERS]), rng.choice(CUSTOMERS)]
            ),
            currency_code=None,
            country_code=rng.choice([999, 999, None]),
            provider_id=rng.choice([None, -1, 2, 10, 2**63 - 1]),
            product_id=rng.choice([None, "prod-1", "prod-2", "prod-10", "prod-new"]),
            product_category=rng.choice(TEXTS),
            channel_id=rng.choice([None, 1, 2]),
            amount=rng.choice(
                [
                    rng.choice(NULL_AND_NON_FINITE_VALUES),
                    0.0,
                    -0.0,
                    0.1,
                    *(rng.randint(-9000, 9000) / 8,) * 6,
                ]
            ),
            txn_value=rng.choice(
                [
                    rng.choice(NULL_AND_NON_FINITE_VALUES),
                    0.0,
                    -1e6,
                    *(rng.randint(8000, 9000) / 8,) * 9,
                ]
            ),
            start_time=utc(f"{rng.choice(months)}-01")
            + timedelta(seconds=rng.randrange(28 * 86400)),
            pricing_strategy=rng.choice([None, 0, 2, 10]),
            fraud_result=rng.choice([None, 0, 0, 1, 7]),
        )
        for _ in range(400)
    ]
    rows += [
        make_payment(customer_id="never pays", amount=amount)
        for amount in NULL_AND_NON_FINITE_VALUES
    ]
    rows += [
        make_payment(customer_id="no time", start_time=None),
        make_payment(customer_id=None, start_time=None, amount=None),
    ]
    rows += [make_payment(customer_id="equal amounts", amount=0.1)] * 7
    rows += [
        make_payment(customer_id="huge", amount=1e12),
        make_payment(customer_id="huge credit", amount=-3e11),
    ]
    boundary_timestamps = [
        "1969-12-31T23:59:59.500000",
        "2024-01-31T23:59:59.999999",
        "2024-02-01",
        "2024-06-16T17:11:29",
    ]
    rows += [
        make_payment(customer_id=f"edge {timestamp}", start_time=timestamp)
        for timestamp in boundary_timestamps
    ]
    rows = with_row_seq(rows + rows[:20])
    return rng.sample(
        [row | {"row_seq": 3 * row["row_seq"] - 50} for row in rows], len(rows)
    )


def make_export_lines():
    amounts = [
        "1e3",
        " 2.50 ",
        "+.5",
        "-0",
        "7.",
        "1e999",
        "Infinity",
        "1d",
        "0x10",
        "1_0",
        '"1,5"',
        "\t3",
        "NaN",
        '""',
    ]
    integers = [
        "2.0",
        " 2 ",
        "2e1",
        "-3",
        "2.5",
        "9223372036854775807",
        "9223372036854775808",
        "two",
        '"#N/A N/A"',
    ]
    timestamps = [
        "2024-02-29",
        "2023-02-29",
        "2024-01-01 23:30:00-04:30",
        "2024-01-01T00:00:00.123456Z",
        "2024-01-01T24:00:00",
    ]
    timestamps += [
        "2024-01-01T00:00:00.1234567",
        "2024-1-1",
        "2024",
        "2024-01-01T10:00",
        " 2024-01-01",
        "2024-01-01Z",
        "null",
    ]
    return [
        *(
            make_export_line(amount=text, customer_id=f"c{i}")
            for i, text in enumerate(amounts)
        ),
        *(
            make_export_line(channel_id=text, customer_id=f"c{i}")
            for i, text in enumerate(integers)
        ),
        *(
            make_export_line(start_time=text, customer_id=f"new {i}")
            for i, text in enumerate(timestamps)
        ),
        make_export_line(
            product_category='"a ""b"", c\\"', customer_id=" A", transaction_id="None"
        ),
        make_export_line(transaction_id="#1", product_category="cafe\u0301"),
        make_export_line(customer_id="", amount="", txn_value="oops"),
        make_export_line(customer_id="<NA>", amount=""),
        make_export_line().rsplit(",", 2)[0],
        make_export_line().rsplit(",", 5)[0],
        make_export_line() + ",",
        make_export_line() + ",x,y",
        make_export_line() + ",x" * 30_000,
        make_export_line(product_category='"never closed'),
        "," * 15,
        "",
        HEADER,
        make_export_line(),
        make_export_line(),
    ]


def payment_lines():
    exports = {
        "b.csv": make_export_lines(),
        "a +50%.csv": make_export_lines()[::-3],
        "header only.csv": [],
        "nothing loads.csv": ["", make_export_line(amount="x")],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in exports.items()
        for line_no, text in enumerate([HEADER, *lines], 1)
    ][::-1]


def score_requests():
    valid_json = json.dumps({"transactions": [make_item()]})
    payloads = [
        [make_item()],
        [
            make_item(CustomerId="B"),
            make_item(Amount=-3),
            make_item(CustomerId="B", Amount=" 1.5e2 "),
            make_item(CustomerId="C"),
        ],
        [
            make_item(),
            make_item(),
            make_item(
                ChannelId=2.0, ProviderId="4", ProductId="prod-new", Memo={"x": [1]}
            ),
        ],
        [
            make_item(
                CustomerId="12345",
                BatchId="true",
                AccountId="{}",
                ProductCategory='\u00e9"\n\U0001f3ab',
            )
        ],
        [
            make_item(
                CustomerId="",
                ProductId="NA",
                TransactionStartTime="2024-01-01T00:30:00+03:00",
            )
        ],
        json.dumps(
            {"caller": "x", "transactions": [dict(reversed(make_item().items()))]},
            indent=2,
        ),
        " \n" + valid_json.replace("CustomerId", "\\u0043ustomerId") + "\r\n",
        [make_item(ProviderId=2**63 - 1, Amount=1e-7, CustomerId="1")],
        [make_item(CustomerId=12345), make_item(ProviderId=2**63)],
        [
            make_item(
                BatchId=True,
                ProductId=["x"],
                CurrencyCode={},
                TransactionStartTime=20240101,
            )
        ],
        [
            make_item(
                Amount=True,
                Value="NaN",
                ChannelId=2.5,
                ProviderId=[1],
                CountryCode="",
                FraudResult=1e30,
            )
        ],
        [
            make_item(without=["Amount"], amount=5, CustomerId=None),
            make_item(TransactionStartTime="2023-02-29"),
        ],
        [make_item(), 3, None, "text", [make_item()], json.dumps(make_item()), {}],
        [None],
        [],
        None,
        "",
        "not json",
        "null",
        "{}",
        '{"transactions": null}',
        '{"transactions": ""}',
        '{"transactions": "[]"}',
        '{"Transactions": []}',
        json.dumps({"transactions": make_item()}),
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:-40],
        valid_json + "}",
        valid_json + " trailing",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    rows = [
        make_request(i, payload, f"2024-07-01T{i % 3:02}:{i:02}:00")
        for i, payload in enumerate(payloads)
    ]
    return rows + rows[::2] + rows[:2] * 3


def risk_labels():
    rng = random.Random(2)
    labelled_customers = [*CUSTOMERS[:-6], "busy", "huge", "never pays", "unknown"]
    return [
        {"customer_id": customer, "is_high_risk": int(rng.random() < 0.4)}
        for customer in labelled_customers
    ]


def run_predictions():
    rng = random.Random(3)
    labels = {row["customer_id"]: row["is_high_risk"] for row in risk_labels()}
    predictors_by_run = {
        1: lambda customer: rng.choice(
            [
                *NULL_AND_NON_FINITE_VALUES,
                -0.1,
                -0.0,
                0.0,
                0.001,
                0.3,
                0.5,
                0.6,
                1.0,
                1.2,
                1e300,
            ]
        ),
        2: lambda customer: 0.25,
        3: lambda customer: 0.1 if labels.get(customer) == 0 else None,
        4: lambda customer: 0.5 + labels.get(customer, 0) * 1e-15,
        5: lambda customer: float(labels.get(customer, 0)),
        6: lambda customer: round(
            0.4 * labels.get(customer, 0) + 0.6 * rng.random(), 1
        ),
        99: lambda customer: rng.random(),
    }
    rows = [
        {"run_id": run_id, "customer_id": customer, "probability": predict(customer)}
        for run_id, predict in predictors_by_run.items()
        for customer in rng.sample(CUSTOMERS, 35)
    ]
    return rows + rows[::3]


def training_runs():
    start_day_by_run = {1: 9, 2: 1, 3: 2, 4: 5, 5: 5, 6: 3, 7: 4}
    return [
        {
            "run_id": run_id,
            "model_family": "random_forest",
            "started_at": utc(f"2024-06-0{day}"),
            "n_trees": 50,
        }
        for run_id, day in start_day_by_run.items()
    ]


def run_trees():
    """Build one decision stump per run, with the left leaf's score on the boundary between two risk bands."""
    columns = (
        "node_no",
        "is_leaf",
        "feature",
        "threshold",
        "left_no",
        "right_no",
        "risk_share",
    )
    return [
        {"run_id": run_id, "tree_no": 0, **dict(zip(columns, node))}
        for run_id in range(1, 8)
        for node in (
            (0, False, "txn_hour", run_id - 5.0, 1, 2, 0.5),
            (1, True, "", 0.0, -1, -1, 0.3),
            (2, True, "", 0.0, -1, -1, 1.1 - run_id / 10),
        )
    ]
