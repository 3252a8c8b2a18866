"""DuckDB SQL equivalents of the ``intake`` queries."""

from ledgerscore.queries.shared_sql import (
    EXPORT_RECORDS,
    FIELDS,
    WIRE_NAMES,
    REQUEST_ITEMS,
    USABLE_PAYMENTS,
    expand_template,
    integer,
    number,
    time,
)

CLEAN_PAYMENTS = f"WITH {USABLE_PAYMENTS} SELECT row_seq, {FIELDS} FROM usable"

CLEANING_LOSS_REPORT = f"""
WITH {USABLE_PAYMENTS}
SELECT customer_id IS NULL AS no_customer, start_time IS NULL AS no_time,
       NOT coalesce(isfinite(amount), false) AS no_amount,
       count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM ledger) AS row_percent,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM usable)) AS n_lost_customers
FROM ledger GROUP BY 1, 2, 3"""

REPEATED_PAYMENT_AUDIT = f"""
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT ({FIELDS})) AS n_versions,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
       last(CASE WHEN isfinite(amount) THEN amount END ORDER BY row_seq) AS last_amount
FROM (SELECT * REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", "amount, txn_value")}) FROM payments)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

INFER_EXPORT_SCHEMA = f"""
WITH {EXPORT_RECORDS},
fields AS (
    SELECT file_name, unnest(range(1, 17))::INT AS field_no, unnest([{expand_template("'@'", FIELDS)}]) AS column_name
    FROM (SELECT DISTINCT file_name FROM payment_lines)),
cells AS (
    SELECT file_name, unnest(texts) AS cell, generate_subscripts(texts, 1) AS field_no FROM text_records WHERE fits)
SELECT file_name, fields.field_no, column_name, count(cell) AS n_filled, count({integer("cell")}) AS n_integer,
       count({number("cell")}) AS n_number, count({time("cell")}) AS n_time,
       CASE WHEN n_filled = 0 THEN 'string' WHEN n_integer = n_filled THEN 'bigint'
            WHEN n_number = n_filled THEN 'double' WHEN n_time = n_filled THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM fields LEFT JOIN cells USING (file_name, field_no) GROUP BY 1, 2, 3"""

EXPORT_REJECT_REPORT = f"""
WITH {EXPORT_RECORDS}
SELECT file_name, line_no, reason, CASE WHEN fits THEN coalesce(unreadable, absent) END AS column_name, line_text
FROM records WHERE reason IS NOT NULL"""

FLATTEN_REQUESTS = f"WITH {REQUEST_ITEMS} SELECT request_id, item_no, received_at, {FIELDS} FROM accepted_items"

_FAULTY_MEMBERS = " UNION ALL ".join(
    f"SELECT request_id, item_no, '{wire_name}' AS field_name, json_type(item, '$.{wire_name}') AS sent_as "
    f"FROM items WHERE {name} IS NULL"
    for wire_name, name in zip(WIRE_NAMES.split(", "), FIELDS.split(", "))
)

VALIDATE_REQUEST_FIELDS = f"""
WITH {REQUEST_ITEMS}
SELECT request_id, item_no, field_name,
       CASE WHEN coalesce(sent_as, 'NULL') = 'NULL' THEN 'missing'
            WHEN field_name = 'TransactionStartTime' AND sent_as = 'VARCHAR' THEN 'bad_time'
            ELSE 'bad_type' END AS problem
FROM ({_FAULTY_MEMBERS})"""

REJECT_REQUESTS = f"""
WITH {REQUEST_ITEMS}
SELECT request_id, received_at, status AS reason, n_items, n_bad_items, payload FROM verdicts WHERE status <> 'ok'"""
