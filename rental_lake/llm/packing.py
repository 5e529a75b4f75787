"""Pack documents into token sequences so that each window matches the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
every round a queue is credited its share of a window, emits as many whole tokens as its credit
allows, and carries the remainder over as its deficit. Documents can be split at any token, so a
queue's deficit in any round depends only on its share. Its turns can therefore be computed locally
to its documents, and one prefix sum over all turns gives their output offsets. The result matches a
sequential scheduler run over the whole corpus, without any task or the driver holding all sources.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    greatest,
    lit,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from rental_lake.llm.batches import Ragged, slice_batches, expand_counts
from rental_lake.llm.runtime import ship_library, materialize_result
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.sources.dataset import create_dataframe
from rental_lake.sources.scratch import materialize

# Credit is fixed-point, in units of 1/65,536 token, so that all tasks round identically.
_UNIT = 1 << 16
_BUCKETS_PER_PARTITION = 16
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, round bigint, ids binary"
)


def pack_mixture(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    weights: Mapping[str | None, float] | None = None,
    length: int = 2048,
    window: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Split ``docs`` (doc_id, source, text) into pieces packed in sequences of ``length`` tokens.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` within the document, its ``sequence_id``, ``offset`` and ``round``, and its token
    ``ids`` as bytes. Every token is in exactly one piece, and only the last sequence can be partial.

    A round fills ``window`` sequences. For any number of sources, it matches each source's share of
    ``weights`` to within one token until that source is exhausted; later rounds shrink by its
    share. Sources missing from ``weights`` are packed last. By default each source is weighted by
    its share of the corpus, so all finish together. Documents are also split at turn boundaries, so
    choose a window large enough that each source's turn covers at least one sequence.

    Each queue is ordered by a hash of ``seed``, id and text, so the result is independent of input
    partitioning. Null text is treated as empty, a null source is its own source, and null ids are
    preserved. Long texts span multiple turns. Duplicate rows are all packed, consecutively. Other
    columns are ignored, and empty input returns no pieces.
    """
    if min(length, window) < 1 or any(
        weight < 0 for weight in (weights or {}).values()
    ):
        raise ValueError("Sizes must be positive, and weights must not be negative.")
    spark = docs.sparkSession
    ship_library(spark)
    num_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = (
        docs.selectExpr(
            "bigint(doc_id) doc_id", "string(source) source", "string(text) text"
        )
        .withColumn("rank", xxhash64(lit(seed), "doc_id", "text"))
        .withColumn("bucket", shiftright(shiftright("rank", 32) * num_buckets, 32))
    )
    tokenized = materialize_result(spark, lambda: _tokenize(bucketed, tokenizer))
    token_counts = tokenized.groupBy("source", "bucket").agg(
        F.sum("tokens").alias("tokens")
    )
    turns = materialize_result(
        spark,
        lambda: schedule_deficit_round_robin(
            token_counts, weights or {}, window * length
        ),
    )
    return (
        tokenized.unionByName(turns, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions(
            "bucket", "source", asc_nulls_first("rank"), "round", "doc_id"
        )
        .mapInArrow(
            lambda batches: _place_pieces(batches, tokenizer, length), _PIECES_SCHEMA
        )
    )


def schedule_deficit_round_robin(
    token_counts: DataFrame, weights: Mapping[str | None, float], round_tokens: int
) -> DataFrame:
    """Schedule each source's ``tokens`` by deficit round-robin, in ``bucket`` order.

    Returns one turn per ``source``, bucket and ``round``, with its ``size`` in tokens and its
    ``output`` offset. Within a round, sources are ordered by name.
    """
    round_credit = round_tokens * _UNIT
    total_weight = sum(weights.values())
    quantum_rows = [
        {"name": source, "quantum": ceil(weight * round_credit / total_weight)}
        for source, weight in weights.items()
        if weight
    ]
    quanta = create_dataframe(
        token_counts.sparkSession, quantum_rows, "name string, quantum bigint"
    )
    source_window = Window.partitionBy("source")
    totals = {
        "end": F.sum("tokens").over(source_window.orderBy("bucket")),
        "total": F.sum("tokens").over(source_window),
    }
    source_buckets = materialize(
        token_counts.withColumns(totals).join(quanta, expr("source <=> name"), "left")
    )
    unweighted_tokens, weighted_rounds = source_buckets.selectExpr(
        "nvl(sum(tokens) FILTER (WHERE quantum IS NULL), 1)",
        f"nvl(max({_round_at_position_sql('total - 1')}) + 1, 0)",
    ).first()
    turns = (
        source_buckets.selectExpr(
            "source",
            "bucket",
            "end - tokens AS start",
            "end",
            f"if(quantum IS NULL, {weighted_rounds}, 0) AS first_round",
            f"nvl(quantum, ceil(double(total) * {round_credit} / {unweighted_tokens})) AS quantum",
        )
        # A queue with a quantum below one token skips most rounds, so enumerate its tokens instead.
        .withColumn(
            "rounds",
            expr(
                f"{_round_at_position_sql('end - 1')} - {_round_at_position_sql('start')}"
            ),
        )
        .withColumn(
            "step", expr("explode(sequence(0, least(rounds, end - start - 1)))")
        )
        .withColumn("turn", expr(f"{_round_at_position_sql('start')} + step"))
        .withColumn(
            "turn", greatest("turn", expr(_round_at_position_sql("start + step")))
        )
        .selectExpr(
            "source",
            "bucket",
            "first_round + turn AS round",
            f"least({_tokens_served_sql('turn + 1')}, end) - greatest({_tokens_served_sql('turn')}, start) AS size",
        )
    )
    return _with_output_offsets(turns, ["round", "source", "bucket"])


def _tokens_served_sql(rounds: str) -> str:
    """Return SQL for the number of tokens a queue has emitted after ``rounds`` rounds."""
    return f"(({rounds}) * quantum div {_UNIT})"


def _round_at_position_sql(position: str) -> str:
    """Return SQL for the round in which a queue emits the token at ``position``."""
    return f"((({position} + 1) * {_UNIT} - 1) div quantum)"


def _with_output_offsets(turns: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Add ``output``, the exclusive prefix sum of ``size``. Range partitions share only totals."""
    partitioned = turns.repartitionByRange(*sort_columns)
    with_partition_id = materialize(
        partitioned.withColumn("range", spark_partition_id())
    )
    partition_offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    partition_totals = with_partition_id.groupBy("range").agg(
        F.sum("size").alias("size")
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("range").orderBy(*sort_columns)
    ) - col("size")
    joined = with_partition_id.join(
        partition_totals.select("range", partition_offset.alias("earlier")), "range"
    )
    return joined.select(
        *turns.columns, (col("earlier") + local_offset).alias("output")
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` so that packed output can be audited without reading the token ids."""
    doc_columns = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def _tokenize(docs: DataFrame, tokenizer: DocumentTokenizer) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = tokenizer.compact(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "tokens", pa.array(ids.sizes)
            )
            yield with_counts.append_column("ids", ids.to_binary())

    ddl = "doc_id bigint, source string, rank bigint, bucket bigint, tokens bigint, ids binary"
    return docs.mapInArrow(tokenize_batches, ddl)


def _place_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, length: int
) -> Iterator[pa.RecordBatch]:
    """Assign document tokens to their scheduled turns and yield the resulting pieces.

    Turns sort before their documents and have the same token total, so both advance in lockstep.
    """
    pending_turns = np.empty((3, 0), np.int64)
    for batch in slice_batches(batches, "ids"):
        turns, docs = batch.filter(batch["size"].is_valid()), batch.filter(
            batch["size"].is_null()
        )
        pending_turns = np.hstack(
            [pending_turns, [turns[c].to_numpy() for c in ("size", "output", "round")]]
        )
        if not len(docs):
            continue
        compact_ids = Ragged.from_binary(docs["ids"], tokenizer.compact_dtype)
        ids = Ragged(compact_ids.values.astype(tokenizer.dtype), compact_ids.offsets)
        (sizes, turn_offsets, rounds), num_tokens = pending_turns, len(ids.values)
        starts = sizes.cumsum() - sizes
        bounds = np.union1d(ids.offsets, starts[starts < num_tokens])
        doc_idx, turn_idx = (
            offsets.searchsorted(bounds[:-1], "right") - 1
            for offsets in (ids.offsets, starts)
        )
        run_offsets = turn_offsets[turn_idx] + bounds[:-1] - starts[turn_idx]
        yield _pieces(
            docs, ids, doc_idx, run_offsets, np.diff(bounds), rounds[turn_idx], length
        )
        consumed = np.clip(num_tokens - starts, 0, sizes)
        pending_turns = np.stack([sizes - consumed, turn_offsets + consumed, rounds])[
            :, consumed < sizes
        ]


def _pieces(
    docs: pa.RecordBatch,
    ids: Ragged,
    run_doc_idx: np.ndarray,
    run_offsets: np.ndarray,
    run_sizes: np.ndarray,
    run_rounds: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Split token runs, which cover ``ids`` in order, into pieces at sequence boundaries."""
    run_ends = run_offsets + run_sizes
    run_idx, step = expand_counts((run_ends - 1) // length - run_offsets // length + 1)
    sequence_ids = run_offsets[run_idx] // length + step
    output_offsets = np.maximum(run_offsets[run_idx], sequence_ids * length)
    sizes = np.minimum(run_ends[run_idx], (sequence_ids + 1) * length) - output_offsets
    bounds = np.append(0, np.cumsum(sizes))
    doc_idx = run_doc_idx[run_idx]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": bounds[:-1] - ids.offsets[doc_idx],
            "length": sizes,
            "doc_tokens": ids.sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": output_offsets % length,
            "round": run_rounds[run_idx],
            "ids": Ragged(ids.values, bounds).to_binary(),
        }
    )
