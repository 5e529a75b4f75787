"""Level-wise collocation mining based on SETM (Houtsma and Swami, 1995).

Occurrences of all phrases of a given length are materialized as a relation (piece, position,
phrase) sorted by piece and position, where a piece is a text segment delimited by punctuation or
line breaks. Each level counts the phrases, semi-joins to keep the frequent ones, and merge-joins
adjacent occurrences within a piece to generate the next level.

The relation is stored in sorted runs, each built from about 2 MB of whole texts. Pieces never span
runs, so the merge join needs no sort. Counts are pre-aggregated per run, so even the most frequent
word shuffles only one row per run. Keys are compared by value, never by hash. Frequent groups are
broadcast if their measured size is small enough, and joined to the runs otherwise.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from rental_lake.llm.batches import Ragged, slice_batches
from rental_lake.llm.runtime import (
    ship_library,
    materialize_result,
    text_or_empty,
    to_valid_utf8,
)
from rental_lake.operators.ranking import top_n_per_key
from rental_lake.sources.files import TemporaryFolder
from rental_lake.sources.scratch import materialize, get_checkpoint_folder

UNDETERMINED_LANG = "und"

_IN_WORD, _ENDS_WORD, _ENDS_PIECE = range(3)
_BYTE_KINDS = np.full(256, _IN_WORD, np.uint8)
_BYTE_KINDS[list(b" \t")] = _ENDS_WORD
_BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = _ENDS_PIECE

# Pieces and positions are delta-encoded; ``members`` holds indices into ``groups``.
# A group is keyed by a word or by the ids of two overlapping shorter phrases.
_RUN_SCHEMA_TEMPLATE = "pieces binary, positions binary, members binary, groups array<struct<{}, count: bigint>>"
_WORD_RUN_SCHEMA = _RUN_SCHEMA_TEMPLATE.format("lang: string, word: string")
_PHRASE_RUN_SCHEMA = _RUN_SCHEMA_TEMPLATE.format("head: bigint, tail: bigint")

# Readers buffer a whole row group, and by default the writer checks its size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_BROADCAST_BYTES = 32 << 20
_KEY_OVERHEAD_BYTES = 16
_COUNTING_PASSES = 2


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
    limit: int = 2000,
) -> DataFrame:
    """Return the ``limit`` most cohesive phrases per language in ``docs_df`` (text, lang).

    Each ``phrase`` has 2 to ``max_words`` words and a count ``a`` of at least ``min_count``. ``n``
    is the language's total word count, and ``l`` and ``r`` are the counts of the left and right
    parts of a split. ``score`` is the minimum floor(1000 a n / (l r)) over all splits, taking the
    first split on ties, and the arithmetic is exact beyond 64 bits. A phrase is excluded if a
    longer frequent phrase containing it has at least ``covered_percent`` percent of its count.
    ``rank`` starts at 1, with ties broken by ``a`` descending and then by the phrase's bytes.

    See ``find_frequent_phrases`` for tokenization and the handling of nulls and duplicates. Empty
    input returns no rows.
    """
    phrases_df = find_frequent_phrases(docs_df, min_count, max_words)
    words, n_words = col("words"), size("words")
    candidates_df = phrases_df.where(n_words > 1).withColumnRenamed("count", "a")
    # Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    subphrases = explode(
        array(F.slice(words, 1, n_words - 1), F.slice(words, 2, n_words))
    )
    coverage_df = (
        candidates_df.where(n_words > 2)
        .select("lang", subphrases.alias("words"), "a")
        .groupBy("lang", "words")
        .agg(F.max("a").alias("longer"))
    )
    splits_df = (
        candidates_df.join(coverage_df, ["lang", "words"], "left")
        .where(isnull("longer") | (100 * col("longer") < covered_percent * col("a")))
        .withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    )
    parts = {
        "l": F.slice(words, 1, col("cut")),
        "r": F.slice(words, col("cut") + 1, n_words),
    }
    for side, part in parts.items():
        counts_df = phrases_df.select(
            "lang", words.alias("part"), col("count").alias(side)
        )
        splits_df = splits_df.withColumn("part", part).join(counts_df, ["lang", "part"])
    min_split = F.min(
        struct(cohesion_score("a", "n", "l", "r").alias("score"), "cut", "l", "r")
    )
    scored_df = (
        splits_df.groupBy("lang", array_join(words, " ").alias("phrase"), "a", "n")
        .agg(min_split.alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
    sort_keys = [desc("score"), desc("a"), "phrase"]
    ranked_df = top_n_per_key(
        materialize(scored_df), ["lang"], sort_keys, limit, "rank"
    )
    return ranked_df.select("lang", col("rank").cast("bigint"), *scored_df.columns[1:])


def cohesion_score(count: str, words: str, left: str, right: str) -> Column:
    """Return the lift (observed / expected co-occurrence) of two phrase parts, scaled by 1000."""
    a, n, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in (count, words, left, right)
    )
    return call_function("div", a * n * 1000, left_count * right_count)


def find_frequent_phrases(
    docs_df: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Return the ``words`` and ``count`` of each frequent phrase per ``lang``, including unigrams.

    ``n`` is the language's total word count. Texts are read in full and ASCII-lowercased. Line
    breaks and ``.,;:!?`` delimit pieces, which phrases cannot span; spaces and tabs delimit words.
    Overlapping occurrences and duplicate rows are all counted. Null text is treated as empty, and
    a null language defaults to ``und``. Only ``text`` and ``lang`` are read.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("The least count and the most words must be positive.")
    spark = docs_df.sparkSession
    ship_library(spark)
    language = coalesce(to_valid_utf8("lang"), lit(UNDETERMINED_LANG))
    texts_df = docs_df.select(
        language.alias("lang"), text_or_empty("text").alias("text")
    )

    def mine_phrases() -> DataFrame:
        runs, folder = _materialize_runs(
            texts_df.mapInArrow(_build_word_runs, _WORD_RUN_SCHEMA)
        )
        counts_df = runs.select(inline(arrays_zip("groups.lang", "groups.count")))
        totals_df = materialize(
            counts_df.groupBy("lang").agg(F.sum("count").alias("n"))
        )
        levels = [
            materialize_result(spark, partial(_find_frequent_words, runs, min_count))
        ]
        while len(levels) < max_words and not levels[-1].isEmpty():
            previous_folder = folder
            runs, folder = _materialize_runs(_extend_runs(runs, levels[-1]))
            previous_folder.discard()
            build_next_level = partial(
                _find_frequent_extensions, runs, levels[-1], min_count
            )
            levels.append(materialize_result(spark, build_next_level))
        folder.discard()
        phrase_dfs = (level_df.select("lang", "words", "count") for level_df in levels)
        return reduce(DataFrame.union, phrase_dfs).join(totals_df, "lang")

    return materialize_result(spark, mine_phrases)


def _materialize_runs(runs: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    spark = runs.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), "occurrences")
    indexed_df = runs.withColumn("run", monotonically_increasing_id())
    path = f"{folder.path}/runs"
    indexed_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(indexed_df.schema).parquet(path), folder


def _get_group_key_columns(runs: DataFrame) -> list[str]:
    return runs.schema["groups"].dataType.elementType.names[:-1]


def _count_frequent_groups(runs: DataFrame, min_count: int) -> DataFrame:
    """Count frequent groups one hash bucket at a time to limit the size of each shuffle."""
    key_columns = _get_group_key_columns(runs)

    def count_bucket(bucket: int) -> DataFrame:
        in_bucket = pmod(xxhash64(*key_columns), lit(_COUNTING_PASSES)) == bucket
        grouped = runs.select(inline("groups")).where(in_bucket).groupBy(key_columns)
        return grouped.agg(F.sum("count").alias("count")).where(
            col("count") >= min_count
        )

    bucket_dfs = [
        materialize_result(runs.sparkSession, partial(count_bucket, n))
        for n in range(_COUNTING_PASSES)
    ]
    return reduce(DataFrame.union, bucket_dfs)


def _find_frequent_words(runs: DataFrame, min_count: int) -> DataFrame:
    phrase_columns = {"words": array("word"), "id": monotonically_increasing_id()}
    return _count_frequent_groups(runs, min_count).withColumns(phrase_columns)


def _find_frequent_extensions(
    runs: DataFrame, shorter: DataFrame, min_count: int
) -> DataFrame:
    heads_df = shorter.select(col("id").alias("head"), "lang", "words")
    tails_df = shorter.select(
        col("id").alias("tail"), element_at("words", -1).alias("last")
    )
    words = array_append("words", col("last"))
    phrase_columns = {"words": words, "id": monotonically_increasing_id()}
    frequent_df = _count_frequent_groups(runs, min_count)
    return (
        frequent_df.join(heads_df, "head")
        .join(tails_df, "tail")
        .withColumns(phrase_columns)
    )


def _extend_runs(runs: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Generate occurrences of (n+1)-grams whose prefix and suffix n-grams are both frequent."""
    key_columns = _get_group_key_columns(runs)
    # Words cannot contain newlines, so newline-delimited composite keys cannot collide.
    lookup_df = frequent_df.select(concat_ws("\n", *key_columns).alias("key"), "id")
    (lookup_bytes,) = lookup_df.agg(
        F.sum(octet_length("key") + _KEY_OVERHEAD_BYTES)
    ).first()
    if lookup_bytes <= _BROADCAST_BYTES:
        lookup_bc = runs.sparkSession.sparkContext.broadcast(
            lookup_df.toArrow().combine_chunks()
        )

        def get_broadcast_groups(run: pa.StructScalar) -> pa.Table:
            key_parts = (
                run["groups"].values.field(name).cast(pa.string())
                for name in key_columns
            )
            members = pc.index_in(
                lookup_bc.value["key"], pc.binary_join_element_wise(*key_parts, "\n")
            )
            return pa.table(
                {"member": members, "id": lookup_bc.value["id"]}
            ).drop_null()

        return runs.mapInArrow(
            lambda batches: _build_extended_runs(batches, get_broadcast_groups),
            _PHRASE_RUN_SCHEMA,
        )

    def get_joined_groups(run: pa.StructScalar) -> pa.Table:
        return pa.Table.from_struct_array(run["survivors"].values)

    frequent_by_run_df = (
        runs.select("run", posexplode("groups").alias("member", "group"))
        .select("run", "member", "group.*")
        .join(frequent_df.select(*key_columns, "id"), key_columns)
        .groupBy("run")
        .agg(collect_list(struct("member", "id")).alias("survivors"))
    )
    # Force a sort-merge join: runs compress so well that on-disk size understates broadcast size.
    joined_df = runs.drop("groups").join(frequent_by_run_df.hint("merge"), "run")
    return joined_df.mapInArrow(
        lambda batches: _build_extended_runs(batches, get_joined_groups),
        _PHRASE_RUN_SCHEMA,
    )


def _build_word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        utf8 = Ragged.from_binary(pc.ascii_lower(batch["text"]), np.uint8)
        text_bytes = np.insert(utf8.values, utf8.offsets[1:], ord("\n"))
        byte_kinds = _BYTE_KINDS[text_bytes]
        in_word = byte_kinds == _IN_WORD
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        if not len(starts):
            continue
        words = Ragged(text_bytes[in_word], np.append(0, lengths.cumsum())).to_binary()
        words = words.dictionary_encode()
        languages = batch["lang"].dictionary_encode()
        word_counts = np.diff(
            np.searchsorted(starts, utf8.offsets + np.arange(len(utf8.offsets)))
        )
        word_lang_ids = np.repeat(languages.indices.to_numpy(), word_counts)
        members, lang_ids, word_ids = _factorize_pairs(
            word_lang_ids, words.indices.to_numpy()
        )
        key = {
            "lang": languages.dictionary.take(lang_ids),
            "word": words.dictionary.take(word_ids).cast(pa.string()),
        }
        pieces = np.searchsorted(np.flatnonzero(byte_kinds == _ENDS_PIECE), starts)
        yield _run(pieces, np.arange(len(starts)), members, key)


def _build_extended_runs(
    batches: Iterator[pa.RecordBatch],
    get_frequent_groups: Callable[[pa.StructScalar], pa.Table],
) -> Iterator[pa.RecordBatch]:
    for run in (row for batch in batches for row in batch.to_struct_array()):
        *deltas, members = (
            _decode_byte_planes(run[name])
            for name in ("pieces", "positions", "members")
        )
        frequent_groups = get_frequent_groups(run)
        phrase_ids = np.full(members.max() + 1, -1)
        phrase_ids[frequent_groups["member"].to_numpy()] = frequent_groups[
            "id"
        ].to_numpy()
        frequent_indices = np.flatnonzero(phrase_ids[members] >= 0)
        pieces, positions = (delta.cumsum()[frequent_indices] for delta in deltas)
        # This is a self-join on a sorted run, so each row can only match the next row.
        matches = np.flatnonzero(
            (pieces[1:] == pieces[:-1]) & (positions[1:] == positions[:-1] + 1)
        )
        if len(matches):
            extended_members, head, tail = _factorize_pairs(
                members[frequent_indices[matches]],
                members[frequent_indices[matches + 1]],
            )
            key = {"head": phrase_ids[head], "tail": phrase_ids[tail]}
            yield _run(pieces[matches], positions[matches], extended_members, key)


def _factorize_pairs(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a code per pair and the distinct pairs as two arrays, sorted to aid compression."""
    unique_pairs, codes = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
    return codes, unique_pairs >> 32, unique_pairs & 0xFFFFFFFF


def _run(
    pieces: np.ndarray, positions: np.ndarray, members: np.ndarray, key: dict
) -> pa.RecordBatch:
    groups = pa.record_batch(key | {"count": np.bincount(members)}).to_struct_array()
    int_columns = {
        "pieces": np.diff(pieces, prepend=0),
        "positions": np.diff(positions, prepend=0),
        "members": members,
    }
    encoded = {
        name: [_encode_byte_planes(values)] for name, values in int_columns.items()
    }
    return pa.record_batch(
        encoded | {"groups": pa.ListArray.from_arrays([0, len(groups)], groups)}
    )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode uint32 values as four byte planes (byte stream split) to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _decode_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(planes.as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )
