import random
from hashlib import sha256

from pyspark.sql.functions import concat, lit

from rental_lake.llm import queries
from rental_lake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, sort_rows, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = "doc_id", "n_lines", "n_dropped", "kept_text"


def expected_line_dedup(rows):
    """Deduplicate lines in doc_id order, tracking the first document that contains each line."""
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            key = line.encode().strip().lower().decode()
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return sort_rows(result)


def test_keeps_lines_only_in_first_document_across_ranges_and_batches(
    spark, many_tasks
):
    rng = random.Random(1)
    lines = [generate_text(rng, 3) for _ in range(150)] + ["All rights reserved"] * 150
    lines += ["\tALL RIGHTS reserved \r", "Éléphant rose", "éléphant rose"] * 9
    lines += ["😀" * 9, "😀" * 10, ""] * 9
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(-99, 200)
    ]
    rows.append((-100, "All rights reserved\n" * 700))
    docs = make_df(spark, DOCS_SCHEMA, rng.sample(rows, len(rows)))
    assert collect_tuples(
        apply_bitmaps(docs, build_keep_bitmaps(docs)), *RESULT_COLUMNS
    ) == expected_line_dedup(rows)


def test_bitmap_is_run_length_encoded_and_applies_only_to_original_text(spark):
    footer = "the same footer"
    docs = documents(spark, [footer, f"a\nb\n{footer}\n{footer}\nc\n{footer}", footer])
    bitmaps = build_keep_bitmaps(docs)
    assert "text" not in bitmaps.columns
    assert collect_tuples(
        bitmaps, "doc_id", "n_dropped", "keep.start", "keep.length"
    ) == [
        (0, 0, [0], [1]),
        (1, 3, [0, 4], [2, 1]),
        (2, 1, [], []),
    ]
    edited = docs.withColumn("text", concat("text", lit("!")))
    assert collect_tuples(
        apply_bitmaps(edited, bitmaps), "kept_text"
    ) == collect_tuples(edited, "text")


def test_handles_edge_case_rows(spark, many_tasks):
    line = "a line that is long enough"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        *[(5, f"{line}\nonly under five")] * 2,
        (0, line),
    ]
    rows += [
        (5, "only under five\nand another text"),
        (None, f"{line}\nwithout any id"),
    ]
    rows += [(None, "without any id"), (6, f"{line}\nx\n" * 1_500 + "y" * 3_000_000)]
    docs = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        "bitmap",
        "keep",
        "text_hash",
        "n_lines",
        "hash",
    )
    result = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert collect_tuples(result, *RESULT_COLUMNS) == expected_line_dedup(rows)
    assert set(collect_tuples(result, "bitmap", "keep", "text_hash")) == {
        ("theirs",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0


def test_sample_data_matches_reference_implementation(spark):
    expected = expected_line_dedup(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_table("documents")]
    )
    digests = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]
    assert (
        collect_tuples(queries.deduplicated_lines(spark, get_data_dir("sf0.01")))
        == digests
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)
