"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licences.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position,
so even a line that appears in a third of all documents is spread over many tasks without skew.
Each task streams through its partition, keeping only the first document of the current hash as
state. The result is a run-length encoded bitmap per document that can be stored and applied later.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rental_lake.llm.batches import Ragged
from rental_lake.llm.runtime import (
    ship_library,
    unique_column_name,
    materialize_result,
    text_or_empty,
)
from rental_lake.llm.spans import let
from rental_lake.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_VERSION_KEY = ["doc_id", "text_hash"]
_FINDINGS_SCHEMA = """hash binary, doc_id bigint, text_hash bigint, position int, is_repeat boolean,
    opens_range boolean"""


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute ``n_lines``, ``n_dropped`` and the ``keep`` bitmap for ``docs`` (doc_id, text).

    ``keep`` marks the retained lines, run-length encoded as (start, length). Lines are split on
    line feeds and compared by 128-bit hash after trimming whitespace and lowercasing ASCII letters.
    A line of at least ``min_chars`` is kept only in the lowest-id document that contains it,
    including any repeats within that document. Shorter lines are always kept.

    The result has one row per id and ``text_hash``, so duplicate rows are collapsed. Different
    texts with the same id count as one document, and null ids sort last. Null or empty text counts
    as one empty line, and long texts are not truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def hash_line(line: Column) -> Column:
        lowercased = translate(line, string.ascii_uppercase, string.ascii_lowercase)
        return when(length(line) >= min_chars, unhex(md5(lowercased)))

    def build_bitmaps() -> DataFrame:
        trimmed_lines = transform(
            _split_lines(), lambda line: btrim(line, lit(_WHITE_SPACE))
        )
        hashed_docs = materialize(
            docs.select(
                *_version_key_columns(),
                transform(trimmed_lines, hash_line).alias("hashes"),
            )
        )
        lines = hashed_docs.select(
            *_VERSION_KEY, posexplode("hashes").alias("position", "hash")
        )
        duplicates = _find_duplicate_lines(lines.where(col("hash").isNotNull()))
        line_counts = hashed_docs.select(*_VERSION_KEY, size("hashes").alias("n_lines"))
        return (
            line_counts.unionByName(duplicates, allowMissingColumns=True)
            .groupBy(_VERSION_KEY)
            .agg(
                F.max("n_lines").alias("n_lines"),
                sort_array(collect_set("position")).alias("dropped"),
            )
            .select(
                *_VERSION_KEY,
                col("n_lines").cast("bigint"),
                size("dropped").cast("bigint").alias("n_dropped"),
                _compute_kept_runs(col("dropped"), col("n_lines")).alias("keep"),
            )
        )

    return materialize_result(spark, build_bitmaps)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` using the output of ``build_keep_bitmaps``.

    Text that has no bitmap, or has changed since its bitmap was built, is kept in full.
    ``kept_text`` is empty if the text is null or all its lines are dropped. Duplicate rows get
    identical results.
    """
    bitmap_col = unique_column_name(docs, "bitmap")
    bitmap, (doc_id, text_hash) = col(bitmap_col), _version_key_columns()
    bitmaps_with_drops = bitmaps.where(col("n_dropped") > 0).select(
        struct("*").alias(bitmap_col)
    )
    join_condition = doc_id.eqNullSafe(bitmap["doc_id"]) & (
        text_hash == bitmap["text_hash"]
    )

    def join_kept_lines(lines: Column) -> Column:
        runs = transform(
            bitmap["keep"], lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return array_join(flatten(runs), "\n")

    kept_text = when(bitmap.isNull(), text_or_empty("text")).otherwise(
        let(_split_lines(), join_kept_lines)
    )
    output_columns = {
        "kept_text": kept_text,
        "n_lines": coalesce(bitmap["n_lines"], size(_split_lines())),
        "n_dropped": zeroifnull(bitmap["n_dropped"]),
    }
    return (
        docs.join(bitmaps_with_drops, join_condition, "left")
        .withColumns(output_columns)
        .drop(bitmap_col)
    )


def _split_lines() -> Column:
    return split(text_or_empty("text"), "\n")


def _version_key_columns() -> list[Column]:
    text_hash = xxhash64(text_or_empty("text"))
    return [col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")]


def _compute_kept_runs(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash also appears in a document with a lower id."""
    sort_order = "hash", asc_nulls_last("doc_id"), "position", "text_hash"
    partitioned = lines.select("hash", *_VERSION_KEY, "position").repartitionByRange(
        *sort_order
    )
    flagged = materialize(
        partitioned.sortWithinPartitions(*sort_order).mapInArrow(
            _scan_range_for_duplicates, _FINDINGS_SCHEMA
        )
    )
    # A partition's first hash may start in an earlier partition, so each also emits its last hash.
    boundary_rows = flagged.where(~col("is_repeat"))
    first_docs = boundary_rows.groupBy("hash").agg(F.min("doc_id").alias("owner"))
    boundary_duplicates = (
        boundary_rows.where("opens_range")
        .join(first_docs, "hash")
        .where("NOT doc_id <=> owner")
    )
    duplicates = flagged.where("is_repeat").unionByName(
        boundary_duplicates.drop("owner")
    )
    return duplicates.select(*_VERSION_KEY, "position")


def _scan_range_for_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's duplicates and boundary rows.

    Boundary rows are the first document's rows for the first hash, and the last hash's first row.
    """
    carryover_row, is_first_hash = None, True
    for batch in filter(len, batches):
        rows = (
            batch
            if carryover_row is None
            else pa.concat_batches([carryover_row, batch])
        )
        hashes = Ragged.from_binary(rows["hash"], np.uint64).values.reshape(-1, 2)
        is_new_hash = np.append(True, (hashes[1:] != hashes[:-1]).any(axis=1))
        run_starts = np.flatnonzero(is_new_hash)[is_new_hash.cumsum() - 1]
        ids = np.array(rows["doc_id"].fill_null(0))
        has_id = np.array(rows["doc_id"].is_valid())
        is_duplicate = (ids != ids[run_starts]) | (has_id != has_id[run_starts])
        in_first_run = is_first_hash & (run_starts == 0)
        flagged = _append_flag_columns(rows, is_duplicate, in_first_run)[-len(batch) :]
        yield flagged.filter((is_duplicate | in_first_run)[-len(batch) :])
        carryover_row = rows.take(run_starts[-1:])
        is_first_hash = in_first_run[-1]
    if not is_first_hash:
        yield _append_flag_columns(carryover_row, np.array([False]), np.array([False]))


def _append_flag_columns(
    rows: pa.RecordBatch, is_duplicate: np.ndarray, in_first_run: np.ndarray
) -> pa.RecordBatch:
    flagged = rows.append_column("is_repeat", pa.array(is_duplicate))
    return flagged.append_column("opens_range", pa.array(in_first_run))
