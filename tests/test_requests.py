"""Tests for validating and responding to scoring requests. The malformed payloads are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from ledgerscore.models.logistic import LOGISTIC, LogisticModel
from ledgerscore.models.risk_model import RiskModel
from ledgerscore.models.storage import load_model
from ledgerscore.plans.ingest import split_requests
from ledgerscore.plans.scoring import answer_requests, read_responses
from ledgerscore.runtime import cached
from ledgerscore.sources.requests import (
    explode_accepted_items,
    parse_and_validate_requests,
    get_field_errors,
)
from ledgerscore.sources.tables import table_path
from tests.builders import (
    make_item,
    make_ledger,
    make_payment,
    read_rows,
    make_request,
    collect_sorted_rows,
    table,
)


def validate_payloads(spark, *payloads):
    return parse_and_validate_requests(
        table(
            spark,
            "score_requests",
            [make_request(*id_and_payload) for id_and_payload in enumerate(payloads)],
        )
    )


def test_request_is_rejected_if_any_item_is_invalid(spark):
    requests = validate_payloads(
        spark,
        [make_item(), make_item(Amount="1.5")],
        [make_item(), make_item(Amount="abc")],
        [],
        '{"transactions": [',
    )
    assert collect_sorted_rows(
        requests, "request_id", "status", "n_items", "n_bad_items"
    ) == [
        (0, "ok", 2, 0),
        (1, "invalid", 2, 1),
        (2, "empty", 0, 0),
        (3, "malformed", None, None),
    ]


def test_string_field_accepts_numbers_only_when_quoted(spark):
    requests = validate_payloads(
        spark, [make_item(CustomerId=7)], [make_item(CustomerId="7")]
    )
    assert collect_sorted_rows(
        explode_accepted_items(requests), "request_id", "customer_id"
    ) == [(1, "7")]


def test_duplicate_json_key_uses_last_value(spark):
    payload = json.dumps({"transactions": [make_item()]}).replace(
        '"FraudResult"', '"Amount": 5, "FraudResult"'
    )
    assert collect_sorted_rows(
        explode_accepted_items(validate_payloads(spark, payload)), "amount"
    ) == [(5.0,)]


def make_raw_payload(extra_fields="", **literals):
    """Build a single-item payload with ``literals`` as raw JSON values and ``extra_fields`` prepended to the item."""
    payload = json.dumps(
        {"transactions": [make_item(**{name: f"<{name}>" for name in literals})]}
    )
    for name, literal in literals.items():
        payload = payload.replace(f'"<{name}>"', literal)
    return payload.replace("[{", "[{" + extra_fields, 1)


@pytest.mark.parametrize("allow_duplicate_keys", ["true", "false"])
def test_json_parsing_edge_cases(spark, setting, allow_duplicate_keys):
    setting("spark.sql.variant.allowDuplicateKeys", allow_duplicate_keys)
    duplicate_fields = '"note":1,"note":2,'
    cases = [
        (make_raw_payload() + ',"x":1', "malformed", None),
        ('1,"body":' + make_raw_payload(), "malformed", None),
        (make_raw_payload() + "," + make_raw_payload(), "malformed", None),
        ('{}],"entries":[{},' + make_raw_payload(), "malformed", None),
        (make_raw_payload() + ",{}]}", "malformed", None),
        (make_raw_payload(Amount="NaN"), "malformed", None),
        (make_raw_payload(Memo="[" * 50_000 + "]" * 49_999), "malformed", None),
        (make_raw_payload(Memo="[" * 50_000 + "1 2" + "]" * 50_000), "malformed", None),
        (make_raw_payload(duplicate_fields, BatchId='"b"'), "ok", 1),
        (make_raw_payload(duplicate_fields, BatchId='"77"'), "ok", 1),
        (make_raw_payload(ChannelId="9007199254740993.0"), "ok", 9007199254740993),
        (make_raw_payload(ProductCategory='"' + "x" * 21_000_000 + '"'), "ok", 1),
        (make_raw_payload(Memo="[" * 1100 + "]" * 1100), "ok", 1),
        (make_raw_payload(Memo='{"]":[' * 50_000 + "]}" * 50_000), "ok", 1),
        (make_raw_payload(Memo="9" * 5000, BatchId='"1\\ud800"'), "ok", 1),
        (make_raw_payload(duplicate_fields, Amount='"abc"'), "invalid", "Amount"),
        (make_raw_payload(ChannelId="2.0000000000000000001"), "invalid", "ChannelId"),
        (make_raw_payload(BatchId="1e999"), "invalid", "BatchId"),
    ]
    requests = validate_payloads(
        spark, *(payload for payload, _, _ in cases)
    ).checkpoint()

    def get_expected_details(target_status):
        return [
            (request_id, detail)
            for request_id, (_, status, detail) in enumerate(cases)
            if status == target_status
        ]

    assert collect_sorted_rows(requests, "request_id", "status") == list(
        enumerate(status for _, status, _ in cases)
    )
    assert collect_sorted_rows(
        explode_accepted_items(requests), "request_id", "channel_id"
    ) == get_expected_details("ok")
    assert collect_sorted_rows(
        get_field_errors(requests), "request_id", "field_name"
    ) == get_expected_details("invalid")


def test_all_field_errors_are_reported(spark):
    invalid_item = make_item(
        without=["BatchId"], AccountId=None, ChannelId=1.5, TransactionStartTime="soon"
    )
    assert collect_sorted_rows(
        get_field_errors(validate_payloads(spark, [make_item(), invalid_item])),
        "item_no",
        "field_name",
        "problem",
    ) == [
        (1, "AccountId", "missing"),
        (1, "BatchId", "missing"),
        (1, "ChannelId", "bad_type"),
        (1, "TransactionStartTime", "bad_time"),
    ]


def test_every_request_is_either_accepted_or_rejected(spark, odd_dir, tmp_path):
    version = split_requests(
        spark, table_path(odd_dir, "score_requests"), str(tmp_path)
    )
    output_ids = collect_sorted_rows(
        version.read("accepted"), "request_id"
    ) + collect_sorted_rows(version.read("refused"), "request_id")
    assert sorted(output_ids) == sorted(
        {(row["request_id"],) for row in read_rows(odd_dir, "score_requests")}
    )


def test_response_scores_customer_whose_last_item_comes_first(
    spark, small_dir, tmp_path
):
    model = load_model(spark, small_dir, LOGISTIC)
    items = [
        make_item(CustomerId="A"),
        make_item(CustomerId="B", Amount=7),
        make_item(CustomerId="B", Amount=-2),
        make_item(CustomerId="A"),
    ]
    version = answer_requests(
        table(spark, "score_requests", [make_request(1, items), make_request(2, [])]),
        model,
        str(tmp_path),
    )

    expected_score = model.score(
        make_ledger(
            spark, [make_payment(customer_id="B", amount=amount) for amount in (7, -2)]
        )
    ).first()
    part_files = Path(version.folder, "replies.json").glob("part-*")
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert sorted(
        map(json.loads, lines), key=lambda response: response["request_id"]
    ) == [
        {"request_id": 1, "status": "ok", **expected_score.asDict()},
        {"request_id": 2, "status": "empty"},
    ]
    assert collect_sorted_rows(
        version.read("refused"), "request_id", "reason", "payload"
    ) == [(2, "empty", '{"transactions": []}')]


def test_responses_are_written_from_cached_parsed_requests(
    spark, small_dir, tmp_path, written_from_full_cache
):
    requests = table(
        spark, "score_requests", [make_request(1, [make_item()]), make_request(2, [])]
    )
    answer_requests(requests, load_model(spark, small_dir, LOGISTIC), str(tmp_path))
    assert written_from_full_cache == ["replies"]


def test_duplicate_request_id_gets_one_response_and_keeps_distinct_rejections(
    spark, small_dir, tmp_path
):
    request_log = [
        *[make_request(1, [make_item()])] * 3,
        *[make_request(2, [])] * 2,
        make_request(2, [], received_at="2024-07-02T08:00:00"),
        make_request(3, [make_item()]),
        make_request(3, None),
        make_request(4, None),
        make_request(4, [make_item()]),
        make_request(None, [make_item()]),
    ]
    requests = table(spark, "score_requests", request_log).coalesce(1)
    version = answer_requests(
        requests, load_model(spark, small_dir, LOGISTIC), str(tmp_path)
    )
    responses = read_responses(version)
    assert collect_sorted_rows(responses, "request_id", "status", "customer_id") == [
        (1, "ok", "A"),
        (2, "empty", None),
        (3, "ok", "A"),
        (4, "malformed", None),
        (None, "ok", "A"),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    responses.filter("status = 'ok'"), "risk_probability"
                )
            )
        )
        == 1
    )
    rejected = collect_sorted_rows(version.read("refused"), "request_id", "reason")
    assert rejected == [(2, "empty"), (2, "empty"), (3, "malformed"), (4, "malformed")]


def test_non_scoring_fields_are_validated_but_not_cached(
    spark, small_dir, tmp_path, monkeypatch
):
    schemas = []
    monkeypatch.setattr(
        "ledgerscore.plans.scoring.cached",
        lambda df: schemas.append(df.schema) or cached(df),
    )
    requests = table(
        spark,
        "score_requests",
        [make_request(1, [make_item()]), make_request(2, [make_item(BatchId=None)])],
    )
    version = answer_requests(
        requests, load_model(spark, small_dir, LOGISTIC), str(tmp_path)
    )
    assert collect_sorted_rows(read_responses(version), "request_id", "status") == [
        (1, "ok"),
        (2, "invalid"),
    ]
    cached_fields = set(schemas[0]["items"].dataType.elementType.names)
    assert cached_fields.isdisjoint(
        {"transaction_id", "batch_id", "account_id", "subscription_id", "currency_code"}
    )


def test_custom_aggregate_can_read_any_item_field(spark, small_dir, tmp_path):
    base_encoder = load_model(spark, small_dir, LOGISTIC).encoder
    scaling = base_encoder.scaling.covering([*base_encoder.features, "n_batches"])
    encoder = replace(
        base_encoder,
        scaling=scaling,
        aggregates={"n_batches": "count(DISTINCT batch_id)"},
    )
    model = RiskModel(encoder, LogisticModel({"n_batches": 1.0}, intercept=-2.0))
    requests = table(
        spark,
        "score_requests",
        [make_request(1, [make_item(BatchId=batch_id) for batch_id in "aab"])],
    )
    assert collect_sorted_rows(
        read_responses(answer_requests(requests, model, str(tmp_path))),
        "risk_probability",
    ) == [(0.5,)]
