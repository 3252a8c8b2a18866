"""Tests for term tokenization against a reference regex, and for contamination detection in text without spaces."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm import arrays
from ledgerscore.llm.decontamination import to_completion_items, find_contamination
from ledgerscore.runtime import create_small_df
from tests.llm.corpora import make_documents, collect_sorted_by_id

SINGLE_CHAR_TERM = r"[\p{Han}\p{Hiragana}\p{Katakana}\U0001F300-\U0001FAFF]"
TERM = regex.compile(rf"{SINGLE_CHAR_TERM}|(?:(?!{SINGLE_CHAR_TERM})[\pL\pM\pN])+")
CHARACTERS = "aZ7 .\n\x00éÉµº«©×жЖ،क्।’—…€，。々漢かカ한\u00a0\u0301\u200b\u3000\U0001f3ab\U00020000"


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(CHARACTERS), min_size=1, max_size=5))
def test_splits_text_into_alphanumeric_runs_and_single_character_terms(texts):
    terms = arrays.split_terms(pa.array(texts, pa.string()))
    actual = arrays.build_list_array(
        terms.vocabulary.take(terms.codes), terms.offsets
    ).to_pylist()
    assert actual == [TERM.findall((text or "").lower()) for text in texts]


def test_detects_contamination_in_text_without_spaces(spark):
    """The benchmark item and documents are synthetic."""
    benchmark_df = create_small_df(
        spark,
        [(1, "小明有三个苹果，又买了五个，一共有几个？八个")],
        "item_id bigint, text string",
    )
    texts = [
        "老师问小明有三个苹果,又买了五个,一共有几个?八个就是答案",
        "小明今天去市场，买了苹果和香蕉，一共花了八元。",
    ]
    results = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts), to_completion_items(benchmark_df)
        )
    )
    assert [row["contaminated"] for row in results] == [True, False]
