"""The payment schema and the model's feature and label columns."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A payment field: its column in the ledger, its name in exports and requests, and its SQL type."""

    name: str
    wire_name: str
    type: str


# The sixteen payment fields, in source column order.
FIELDS = (
    Field("transaction_id", "TransactionId", "string"),
    Field("batch_id", "BatchId", "string"),
    Field("account_id", "AccountId", "string"),
    Field("subscription_id", "SubscriptionId", "string"),
    Field("customer_id", "CustomerId", "string"),
    Field("currency_code", "CurrencyCode", "string"),
    Field("country_code", "CountryCode", "bigint"),
    Field("provider_id", "ProviderId", "bigint"),
    Field("product_id", "ProductId", "string"),
    Field("product_category", "ProductCategory", "string"),
    Field("channel_id", "ChannelId", "bigint"),
    Field("amount", "Amount", "double"),
    Field("txn_value", "Value", "double"),
    Field("start_time", "TransactionStartTime", "timestamp"),
    Field("pricing_strategy", "PricingStrategy", "bigint"),
    Field("fraud_result", "FraudResult", "bigint"),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)

# A payment missing any of these cannot be used to model customer behaviour.
REQUIRED_FIELDS = ("customer_id", "amount", "start_time")

LABEL = "is_high_risk"

# Model inputs: numeric features are standardised, categorical ones are encoded, passthrough ones are used unchanged.
NUMERIC_FEATURES = (
    "amount",
    "abs_amount",
    "txn_hour",
    "txn_day",
    "txn_month",
    "total_amount",
    "average_amount",
    "txn_count",
    "std_amount",
)
CATEGORICAL_FEATURES = (
    "product_id",
    "product_category",
    "channel_id",
    "provider_id",
    "pricing_strategy",
)
PASSTHROUGH_FEATURES = ("country_code", "fraud_result", "txn_year")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + PASSTHROUGH_FEATURES

RFM = ("recency", "frequency", "monetary")

DEFAULT_SEED = 42


def fields_with_string_types(names: Iterable[str]) -> tuple[Field, ...]:
    """Return the payment fields with the named categoricals as strings, for sources that send codes such as ``web``."""
    names = set(names)
    if invalid_names := names - set(CATEGORICAL_FEATURES):
        raise ValueError(
            f"Only categories can be declared as text, not {sorted(invalid_names)}"
        )
    return tuple(
        field._replace(type="string") if field.name in names else field
        for field in FIELDS
    )


def fields_ddl(fields: Iterable[Field] = FIELDS) -> str:
    """Return the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
