"""An immutable mapping from categories to numeric values, with a lookup strategy chosen by its measured size."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerscore.functions.columns import sql_string_literal, with_sql_columns
from ledgerscore.runtime import fits_broadcast, materialize, get_shuffle_partitions

MAX_INLINE_ENTRIES = 500
MAX_INLINE_BYTES = 40_000


@dataclass(frozen=True)
class CategoryMap:
    """Maps (``feature``, ``category``) pairs to numbers. Null is a valid category; unmapped pairs get ``default``.

    Up to a few hundred ``entries`` are inlined as literals in the query plan. A larger ``table`` uses a broadcast
    join if it fits, and otherwise a salted shuffle join, since customers are skewed towards a few categories.
    """

    table: DataFrame
    default: float | int | None
    entries: Sequence[Row] | None
    can_broadcast: bool

    @classmethod
    def of(
        cls, table: DataFrame, value: str, default: float | int | None
    ) -> "CategoryMap":
        """Build a mapping from the column named by ``value``, ignoring rows where it is null."""
        table = table.filter(F.isnotnull(value)).select(
            "feature", "category", F.col(value).alias("value")
        )
        entries = table.take(MAX_INLINE_ENTRIES + 1)
        text_bytes = sum(len((entry.category or "").encode()) for entry in entries)
        if len(entries) <= MAX_INLINE_ENTRIES and text_bytes <= MAX_INLINE_BYTES:
            return cls(table, default, entries, can_broadcast=True)
        table = materialize(table)
        return cls(table, default, None, fits_broadcast(table))

    @property
    def is_inline(self) -> bool:
        """Whether lookups use an inline expression instead of a join."""
        return self.entries is not None

    def apply(self, customers: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace each column in ``features`` with its encoded value."""
        if self.is_inline:
            return with_sql_columns(
                customers,
                {name: self._or_default(self._inline_sql(name)) for name in features},
            )
        if not self.can_broadcast:
            customers = materialize(customers)
        encoded = customers
        for name in features:
            if self.can_broadcast:
                joined = self._broadcast_join(encoded, name)
            else:
                joined = self._salted_join(encoded, name, customers)
            encoded = joined.withColumn(
                name, F.expr(self._or_default("_value"))
            ).select(*customers.columns)
        return encoded

    @property
    def _value_type(self) -> str:
        return dict(self.table.dtypes)["value"]

    def _constant_sql(self, number: float | int | None) -> str:
        return "NULL" if number is None else f"{self._value_type}('{number!r}')"

    def _or_default(self, value_sql: str) -> str:
        return f"coalesce({value_sql}, {self._constant_sql(self.default)})"

    def _inline_sql(self, feature: str) -> str:
        mapping = {
            entry.category: entry.value
            for entry in self.entries
            if entry.feature == feature
        }
        null_value_sql = self._constant_sql(mapping.pop(None, None))
        map_sql = f"from_json({sql_string_literal(json.dumps(mapping))}, 'map<string, {self._value_type}>')"
        return f"if({feature} IS NULL, {null_value_sql}, try_element_at({map_sql}, string({feature})))"

    def _lookup(self, feature: str) -> DataFrame:
        return self.table.filter(F.col("feature") == feature).selectExpr(
            "category AS _category", "value AS _value"
        )

    def _broadcast_join(self, rows: DataFrame, feature: str) -> DataFrame:
        join_condition = F.col(feature).cast("string").eqNullSafe(F.col("_category"))
        return rows.join(F.broadcast(self._lookup(feature)), join_condition, "left")

    def _salted_join(
        self, rows: DataFrame, feature: str, customers: DataFrame
    ) -> DataFrame:
        """Left join on (category, salt), replicating lookup entries only for keys that occur in ``customers``."""
        category = F.col(feature).cast("string")
        salt = F.pmod(
            F.xxhash64("customer_id"), F.lit(get_shuffle_partitions(rows.sparkSession))
        )
        salted_keys = customers.select(
            category.alias("_asked"), salt.alias("_salt")
        ).distinct()
        salted_lookup = salted_keys.join(
            self._lookup(feature), F.col("_asked").eqNullSafe(F.col("_category"))
        )
        return rows.join(
            salted_lookup,
            category.eqNullSafe(F.col("_category")) & (salt == F.col("_salt")),
            "left",
        )
