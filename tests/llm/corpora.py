"""Small test corpora. All text is synthetic, including the toxic and garbled samples."""

import random
import re
from collections import Counter

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two  words\n",
    "no\u00a0break\u2003wide\x1cfile\x85next \x00 nul",
    "café cafe\u0301 İSTANBUL \U0001f3ab ▁mark▁ \ufffd",
    "你好，世界。“quoted”",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "12 34 !? ###",
]

# Intermediate and output column names that could collide with a caller's input columns.
CONFLICTING_COLUMNS = """
    document_key document computed findings found runs salt size count first place position rank length turn label
    lookup_slot leader probes input_0 Score
""".split() + ["with.dot and space"]


def make_documents(spark, rows, **columns):
    """Build a documents DataFrame from (id, text) pairs or from plain texts, which are numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids = [doc_id for doc_id, _ in pairs]
    texts = [text for _, text in pairs]
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_with_conflicts(spark, rows, *extra_names, **columns):
    sentinel_columns = {
        name: pa.array(["own"] * len(rows), pa.string())
        for name in (*CONFLICTING_COLUMNS, *extra_names)
    }
    return make_documents(spark, rows, **sentinel_columns, **columns)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_by_id(df):
    return sorted(
        collect_rows(df), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def preserves_input_columns(rows, *extra_names):
    return all(
        row[name] == "own"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_names)
    )


def to_multiset(rows, *names):
    return Counter(tuple(row[name] for name in names) for row in rows)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, syllables="ba ke di lo mu na pe ri so tu"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def sort_by_id(rows):
    """Sort (id, text) pairs by id, nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))
