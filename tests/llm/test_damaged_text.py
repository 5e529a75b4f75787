"""Test that operators tolerate invalid UTF-8. The malformed input is synthetic."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from rental_lake.llm.chat import format_conversations
from rental_lake.llm.decontamination import find_benchmark_items
from rental_lake.llm.jaccard import group_near_duplicates
from rental_lake.llm.language import fit_language_model, identify_language
from rental_lake.llm.packing import pack_mixture
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.llm.web_archives import read_index, read_records, write_packages
from rental_lake.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_tuples

# The email address and token are fake.
INVALID_UTF8_BYTES = (
    generate_text(random.Random(1), 80).encode()
    + b' caf\xe9 \xff a@example.org token = "q7Zp01xk"'
)
DECODED_TEXT = INVALID_UTF8_BYTES.decode(errors="replace")


@pytest.fixture(scope="module")
def docs(spark):
    raw_df = make_df(
        spark,
        "doc_id bigint, raw binary",
        [(1, INVALID_UTF8_BYTES), (2, INVALID_UTF8_BYTES + b" ")],
    )
    return materialize(
        raw_df.selectExpr("doc_id", "string(raw) text", "'no' lang", "'web' source")
    )


@pytest.fixture(scope="module")
def doc(docs):
    return docs.where("doc_id = 1")


def test_fits_model_and_identifies_language(doc):
    assert collect_tuples(
        identify_language(doc, fit_language_model(doc)), "lang_pred"
    ) == [("no",)]


def test_detects_near_duplicates_and_benchmark_items(docs, doc):
    assert collect_tuples(group_near_duplicates(docs), "component_id") == [(1,), (1,)]
    result = find_benchmark_items(docs, doc.withColumnRenamed("doc_id", "item_id"))
    assert collect_tuples(result, "benchmark_items.distance") == [([0],), ([0],)]


def test_tokenization_and_chat_formatting_use_replacement_character(spark, doc, ids_of):
    packed = pack_mixture(doc, DocumentTokenizer(spark))
    assert collect_tuples(packed, "length") == [(len(ids_of(DECODED_TEXT)),)]
    turns = doc.selectExpr("doc_id conv_id", "0 turn", "'user' role", "text")
    assert collect_tuples(format_conversations(turns), "text") == [
        (f"[INST]{DECODED_TEXT}[/INST]",)
    ]


def test_web_archive_preserves_raw_bytes(doc, tmp_path):
    url = lit(b"https://example.org/caf\xe9").cast("string")
    pages = doc.select("doc_id", url, "text").toDF("page_id", "url", "html")
    packages = write_packages(pages, str(tmp_path), datetime.now(UTC))
    assert collect_tuples(read_records(read_index(packages)), "payload") == [
        (INVALID_UTF8_BYTES,)
    ]
