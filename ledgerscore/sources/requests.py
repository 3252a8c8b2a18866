"""Parse and validate scoring requests: JSON payloads whose ``transactions`` array lists a customer's payments (items)."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.columns import with_expensive_columns
from ledgerscore.functions.parsing import parse_sql
from ledgerscore.schema import FIELDS, Field
from ledgerscore.sources.strict_json import parse_items_strict

# Request statuses. A single invalid item makes the whole request invalid.
OK = "ok"
MALFORMED = "malformed"
EMPTY = "empty"
INVALID = "invalid"
STATUSES = (OK, MALFORMED, EMPTY, INVALID)

REJECTIONS_SCHEMA = "request_id bigint, received_at timestamp, reason string, n_items bigint, n_bad_items bigint, payload string"

# Matches a JSON object, array, boolean or number that has been read as a string.
_NON_STRING_JSON_PATTERN = (
    r"""r'^(?:[{\[]|true$|false$|-?\d[\d.eE+-]*$|"?-?Infinity"?$)'"""
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_and_validate_requests(
    requests: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Add ``status``, ``n_items``, ``n_bad_items`` and the typed ``items``, with invalid fields set to null.

    Each row is processed independently, so this supports both batch and streaming DataFrames.
    """
    typed_fields_sql = ", ".join(
        f"{parse_sql(f'item.{wire_name}', dtype)} AS {name}"
        for name, wire_name, dtype in fields
    )
    items = F.expr(f"transform(texts, item -> struct({typed_fields_sql}))")
    parsed = with_expensive_columns(
        _with_item_texts(requests, fields), items=items
    ).drop("texts")

    is_invalid_sql = " OR ".join(f"item.{field.name} IS NULL" for field in fields)
    with_counts = with_expensive_columns(
        parsed,
        n_items=F.expr("bigint(array_size(items))"),
        n_bad_items=F.expr(
            f"bigint(array_size(filter(items, item -> {is_invalid_sql})))"
        ),
    )
    n_items = F.col("n_items")
    n_bad_items = F.col("n_bad_items")
    status = (
        F.when(n_items.isNull(), MALFORMED)
        .when(n_items == 0, EMPTY)
        .when(n_bad_items > 0, INVALID)
        .otherwise(OK)
    )
    return with_counts.withColumn("status", status)


def prune_for_shuffle(validated: DataFrame) -> DataFrame:
    """Reduce shuffle size by nulling the payload of accepted requests and the items of rejected ones."""
    is_accepted = F.col("status") == OK
    pruned_columns = {
        "items": F.when(is_accepted, F.col("items")),
        "payload": F.when(~is_accepted, F.col("payload")),
    }
    return validated.withColumns(pruned_columns)


def deduplicate_requests(validated: DataFrame) -> DataFrame:
    """Deduplicate validated requests by ``request_id`` after applying ``prune_for_shuffle``."""
    return prune_for_shuffle(validated).dropDuplicates(["request_id"])


def explode_accepted_items(validated: DataFrame) -> DataFrame:
    """Return one row per item of each accepted request, with its zero-based array index as ``item_no``."""
    accepted = validated.filter(F.col("status") == OK)
    items = accepted.select(
        "request_id", "received_at", F.posexplode("items").alias("item_no", "item")
    )
    return items.select("request_id", "item_no", "received_at", "item.*")


def extract_request_payments(validated: DataFrame) -> DataFrame:
    """Return the accepted items as a ledger, with ``row_seq`` ordering the payments within each ``request_id``."""
    return explode_accepted_items(validated).withColumnRenamed("item_no", "row_seq")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests with their reason and payload, so that they can be fixed and replayed."""
    return validated.filter(F.col("status") != OK).selectExpr(
        "request_id",
        "received_at",
        "status AS reason",
        "n_items",
        "n_bad_items",
        "payload",
    )


def get_field_errors(
    validated: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Return each item's field errors (``missing``, ``bad_time`` or ``bad_type``), using the fields' wire names.

    Only invalid requests are reparsed, to inspect the raw values of the fields that parsed to null.
    """
    invalid = validated.filter(F.col("status") == INVALID).select(
        "request_id", "payload", "items"
    )
    reparsed = invalid.withColumn("sent", parse_items_strict(F.col("payload"), fields))
    items = reparsed.selectExpr(
        "request_id", "posexplode(arrays_zip(sent, items)) AS (item_no, item)"
    )
    item_errors = items.selectExpr(
        "request_id", "item_no", *map(_field_error_sql, fields)
    )
    field_errors = item_errors.unpivot(
        ["request_id", "item_no"], None, "field_name", "problem"
    )
    return field_errors.filter("problem IS NOT NULL").distinct()


def _field_error_sql(field: Field) -> str:
    parse_error = "bad_time" if field.type == "timestamp" else "bad_type"
    return f"""
        CASE WHEN item.items.{field.name} IS NOT NULL THEN NULL
             WHEN array_contains(item.sent.mistyped, '{field.wire_name}') THEN 'bad_type'
             WHEN item.sent.{field.wire_name} IS NULL THEN 'missing'
             ELSE '{parse_error}' END AS {field.wire_name}"""


def _with_item_texts(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``texts``: the items with each field of an allowed JSON type as a string, or null if there is no item array.

    ``from_json`` is fast, but cannot distinguish the number 5 from the string "5", rounds decimals to doubles, and
    fails on non-object items and on very long or deeply nested values. Only payloads that may be affected fall back
    to the strict parser.

    ``from_json`` also ignores trailing content after the first value. To detect it, the payload is wrapped in an
    array between two random sentinels that a sender cannot predict. The payload is a single complete JSON value
    only if the parsed array has three entries and both sentinels are intact.
    """
    sentinel = uuid.uuid4().hex
    sentinel_json = json.dumps({"seal": sentinel})
    wrapped_payload = F.concat(
        F.lit(f'{{"entries":[{sentinel_json},'),
        "payload",
        F.lit(f",{sentinel_json}]}}"),
    )
    item_ddl = ", ".join(f"{field.wire_name}: string" for field in fields)
    schema = f"entries array<struct<seal: string, transactions: array<struct<{item_ddl}>>>>, unread string"
    ambiguity_patterns = {"string": _NON_STRING_JSON_PATTERN, "bigint": "'[.eE]'"}
    is_ambiguous_sql = " OR ".join(
        f"item.{wire_name} RLIKE {ambiguity_patterns[dtype]}"
        for _, wire_name, dtype in fields
        if dtype in ambiguity_patterns
    )
    unambiguous_items_sql = f"""
        CASE WHEN quick.unread IS NULL AND array_size(quick.entries) = 3
                  AND get(quick.entries, 0).seal = '{sentinel}' AND get(quick.entries, 2).seal = '{sentinel}'
                  AND exists(get(quick.entries, 1).transactions, item -> {is_ambiguous_sql}) IS NOT TRUE
             THEN get(quick.entries, 1).transactions END"""
    fast_parsed = with_expensive_columns(
        requests, quick=F.from_json(wrapped_payload, schema, _STRICT_JSON_OPTIONS)
    )
    with_texts = with_expensive_columns(
        fast_parsed, texts=F.expr(unambiguous_items_sql)
    ).drop("quick")
    strict_items = parse_items_strict(
        F.when(F.isnull("texts"), F.col("payload")), fields
    )
    return with_texts.withColumn(
        "texts",
        F.coalesce(
            "texts", F.transform(strict_items, lambda item: item.dropFields("mistyped"))
        ),
    )
