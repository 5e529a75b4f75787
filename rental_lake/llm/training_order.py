"""Sharded storage of token sequences in training order.

A keyed permutation assigns each sequence a slot (its training position) without a sort or lookup
table. Each slot range is one shard of fixed-size records, so a trainer reads sequentially and
needs only a slot number to resume.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rental_lake.llm.batches import (
    SLICE_BYTES,
    group_consecutive_batches,
    mix64,
    slice_batches,
)
from rental_lake.llm.runtime import (
    map_to_rows,
    open_file,
    publish_file,
    releasing_shuffles,
    ship_library,
    materialize_result,
    resolve_task_path,
)
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.sources.files import Folder
from rental_lake.sources.scratch import materialize

_MANIFEST_FILE = "manifest.json"
_PLAN_FILE = "plan.json"


class FeistelPermutation:
    """A keyed permutation of ``range(size)`` that can be computed independently for each index.

    An eight-round Feistel network permutes a domain rounded up to a power of four. Cycle walking
    re-encrypts out-of-range results until they are in range (Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains", 2002), which takes at most four steps on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        if not ((indices >= 0) & (indices < self._size)).all():
            raise ValueError(f"Numbers must lie between 0 and {self._size - 1}.")
        values = indices.astype(np.uint64)
        mask = np.uint64((1 << self._half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << self._half_bits) | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Shards hold ``per_shard`` records of ``length`` little-endian ids, padded with ``pad_id``."""

    length: int = 2048
    id_bytes: int = 4
    per_shard: int = 8192
    pad_id: int = 0

    @property
    def stride(self) -> int:
        return self.length * self.id_bytes


@dataclass(frozen=True)
class Shards:
    """A sharded training dataset on disk. Reading by slot does not require a Spark session."""

    folder: str
    sequences: int
    key: str
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> "Shards":
        with open_file(f"{folder}/{_MANIFEST_FILE}") as file:
            manifest = json.loads(file.read())
        return cls(
            folder,
            manifest.pop("sequences"),
            manifest.pop("key"),
            ShardLayout(**manifest),
        )

    @property
    def count(self) -> int:
        return -(-self.sequences // self.layout.per_shard)

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.bin"

    def slots(self, shard: int) -> range:
        first_slot = shard * self.layout.per_shard
        return range(
            first_slot, min(first_slot + self.layout.per_shard, self.sequences)
        )

    def read(self, first_slot: int = 0) -> Iterator[tuple[int, bytes]]:
        """Yield (slot, padded ids) pairs in training order, starting at ``first_slot``."""
        for shard in range(first_slot // self.layout.per_shard, self.count):
            yield from self._read_shard(shard, first_slot)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all shards in parallel into a DataFrame of (slot, ids)."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    yield from self._read_shard(shard, 0)

        shard_ids_df = spark.range(self.count, numPartitions=max(self.count, 1))
        return map_to_rows(shard_ids_df, read_partition, "slot bigint, ids binary")

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each sequence's slot, shard, byte offset, token count and passthrough columns."""
        folder = Folder(spark, self.folder)
        completed_waves = filter(str.isdigit, folder.children("waves"))
        attempt_ids = [folder.read_text(f"waves/{wave}") for wave in completed_waves]
        return spark.read.parquet(
            *(f"{self.folder}/index/{attempt_id}" for attempt_id in attempt_ids)
        )

    def _read_shard(self, shard: int, first_slot: int) -> Iterator[tuple[int, bytes]]:
        slots = self.slots(shard)
        stride = self.layout.stride
        batch_size = max(1, SLICE_BYTES // stride)
        with open_file(self.path(shard)) as file:
            if file.size() != len(slots) * stride:
                raise ValueError(
                    f"{self.path(shard)} does not hold {len(slots)} records."
                )
            for batch_start in range(
                max(first_slot, slots.start), slots.stop, batch_size
            ):
                content = file.read_at(
                    batch_size * stride, (batch_start - slots.start) * stride
                )
                for slot, offset in enumerate(
                    range(0, len(content), stride), batch_start
                ):
                    yield slot, content[offset : offset + stride]


def write_shards(
    sequences_df: DataFrame,
    folder: str,
    key: str,
    layout: ShardLayout = ShardLayout(),
    num_waves: int = 4,
) -> Shards:
    """Write ``sequences_df`` (sequence_id, ids) as shards in a new ``folder``, permuted by ``key``.

    Sequence ids must be contiguous from 0, as produced by ``concatenate_documents`` and
    ``assemble_sequences``. A null, missing or duplicate sequence id, or ``ids`` longer than a
    record, raises an error. Null or short ``ids`` are padded. Empty input produces no shards. Other
    columns pass through to the index, whose own columns take precedence on a name collision.

    Shards are written in ``num_waves`` waves, limiting shuffle data to one wave's share of the
    tokens. Each wave rescans ``sequences_df``, so it should be materialized. Task retries are
    idempotent, and the manifest is written only once all shards exist. Until then, repeating the
    call with the same arguments and data resumes after the last completed wave.
    """
    spark = sequences_df.sparkSession
    target = Folder(spark, folder)
    fingerprint = bit_xor(xxhash64("sequence_id", "ids"))
    num_sequences, content_hash = sequences_df.agg(F.count("*"), fingerprint).first()
    manifest = {"sequences": num_sequences, "key": key, **asdict(layout)}
    plan = json.dumps(manifest | {"waves": num_waves, "content": content_hash})
    if not target.children(""):
        target.create(_PLAN_FILE, plan.encode())
    elif (
        target.exists(_MANIFEST_FILE)
        or not target.exists(_PLAN_FILE)
        or target.read_text(_PLAN_FILE) != plan
    ):
        raise FileExistsError(
            f"{folder} is neither empty nor an unfinished write of these shards."
        )
    ship_library(spark)
    shards = Shards(resolve_task_path(target), num_sequences, key, layout)
    permutation = FeistelPermutation(shards.sequences, key)

    @arrow_udf("bigint")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(pc.fill_null(sequence_ids, -1).to_numpy()))

    slotted_df = (
        sequences_df.withColumn("ids", coalesce("ids", lit(b"")))
        .withColumn("n_tokens", expr(f"octet_length(ids) div {layout.id_bytes}"))
        .withColumn("slot", assign_slots.asNondeterministic()("sequence_id"))
        .withColumn("shard", expr(f"slot div {layout.per_shard}"))
        .withColumn("byte_offset", col("slot") % layout.per_shard * layout.stride)
    )
    shards_per_wave = max(1, -(-shards.count // num_waves))
    with releasing_shuffles(spark):
        for first_shard in range(0, max(shards.count, 1), shards_per_wave):
            if target.exists(f"waves/{first_shard}"):
                continue
            # Slots are contiguous, so partitions are balanced without sampling for range bounds.
            wave_df = (
                slotted_df.where(
                    col("shard").between(first_shard, first_shard + shards_per_wave - 1)
                )
                .repartitionById(
                    shards_per_wave, (col("shard") - first_shard).cast("int")
                )
                .sortWithinPartitions("slot")
            )
            index_df = wave_df.mapInArrow(
                _make_shard_writer(shards), slotted_df.drop("ids").schema
            )
            attempt_id = uuid4().hex
            index_df.write.parquet(f"{target.path}/index/{attempt_id}")
            target.create(f"waves/{first_shard}", attempt_id.encode())
    target.create(_MANIFEST_FILE, json.dumps(manifest, indent=2).encode())
    return shards


def _make_shard_writer(
    shards: Shards,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    layout = shards.layout
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_consecutive_batches(batches, "shard"):
            expected_slots = iter(shards.slots(shard))
            with publish_file(shards.path(shard)) as file:
                for batch in slice_batches(shard_batches, "ids"):
                    for slot, ids in zip(
                        batch["slot"].to_pylist(), batch["ids"].to_pylist()
                    ):
                        if slot != next(expected_slots, None):
                            raise ValueError("A sequence id is repeated or missing.")
                        if len(ids) > layout.stride or len(ids) % layout.id_bytes:
                            raise ValueError(f"{len(ids)} bytes do not fit {layout}.")
                        file.write(ids + padding[len(ids) :])
                    yield batch.drop_columns("ids")

    return write_partition


def concatenate_documents(
    docs_df: DataFrame,
    tokenizer: DocumentTokenizer,
    seq_len: int = 2048,
    run_docs: int = 8192,
) -> DataFrame:
    """Tokenize and pack ``docs_df`` (doc_id, text) into materialized input for ``write_shards``.

    Each sequence has token ``ids``, plus the ``doc_ids`` and ``offsets`` of its documents.
    Documents are hash-partitioned into runs of about ``run_docs``, so the result is independent of
    input partitioning. Each run may end with one short sequence. Null text is treated as empty,
    null doc ids and duplicate rows are preserved, and empty input produces no sequences.
    """
    num_runs = max(1, -(-docs_df.count() // run_docs))
    partitioned_df = (
        docs_df.selectExpr("bigint(doc_id) doc_id", "string(text) text")
        .withColumn("rank", xxhash64("doc_id", "text"))
        .withColumn("run", pmod("rank", lit(num_runs)).cast("int"))
        .repartitionById(num_runs, "run")
        .sortWithinPartitions("run", "rank", "doc_id")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for run, run_batches in group_consecutive_batches(batches, "run"):
            for index, sequence in enumerate(
                _pack_sequences(run_batches, tokenizer, seq_len)
            ):
                yield run, index, *sequence

    schema = "run int, number bigint, doc_ids array<bigint>, offsets array<bigint>, ids binary"
    sequences_df = materialize_result(
        docs_df.sparkSession,
        lambda: map_to_rows(partitioned_df, pack_partition, schema),
    )
    run_offset = F.sum("count").over(Window.orderBy("run")) - col("count")
    run_offsets_df = materialize(
        sequences_df.groupBy("run").count().select("run", run_offset.alias("first"))
    )
    return sequences_df.join(run_offsets_df, "run").select(
        (col("first") + col("number")).alias("sequence_id"), "doc_ids", "offsets", "ids"
    )


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, seq_len: int
) -> Iterator[tuple[list[int | None], list[int], bytes]]:
    doc_ids = []
    offsets = []
    chunks = []
    num_tokens = 0
    for batch in slice_batches(batches, "text"):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer(batch["text"]).rows()
        ):
            while len(ids):
                chunk = ids[: seq_len - num_tokens]
                ids = ids[seq_len - num_tokens :]
                doc_ids.append(doc_id)
                offsets.append(num_tokens)
                chunks.append(chunk.tobytes())
                num_tokens += len(chunk)
                if num_tokens == seq_len:
                    yield doc_ids, offsets, b"".join(chunks)
                    doc_ids = []
                    offsets = []
                    chunks = []
                    num_tokens = 0
    if num_tokens:
        yield doc_ids, offsets, b"".join(chunks)
