import hashlib
import os
import random
import struct
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rental_lake.llm import queries
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.llm.training_order import (
    FeistelPermutation,
    ShardLayout,
    Shards,
    concatenate_documents,
    write_shards,
)
from rental_lake.sources.files import Folder
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_dicts, collect_tuples

SEQUENCES_SCHEMA = "sequence_id bigint, ids binary"


@given(st.integers(0, 3000), st.text(max_size=5))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all()
    assert (permutation.backward(slots) == indices).all()


@given(st.integers(1, 2**62), st.text(max_size=5))
def test_slots_match_reference_feistel_network(size, key):
    radix = 2 ** max(1, ((size - 1).bit_length() + 1) // 2)

    def mix64(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def permute(index):
        left, right = divmod(index, radix)
        for round_key in struct.unpack("<8Q", hashlib.sha512(key.encode()).digest()):
            left, right = right, left ^ mix64(right ^ round_key) % radix
        return (
            right * radix + left
            if right * radix + left < size
            else permute(right * radix + left)
        )

    indices = [0, size // 3, size - 1]
    assert FeistelPermutation(size, key).forward(np.array(indices)).tolist() == list(
        map(permute, indices)
    )


def test_interrupted_write_resumes_after_last_committed_batch(
    spark, tmp_path, monkeypatch
):
    sequences = make_df(
        spark, SEQUENCES_SCHEMA, [(i, bytes([i] * 8)) for i in range(8)]
    )
    output_dir = os.path.relpath(tmp_path)
    layout = ShardLayout(2, per_shard=2)
    original_create = Folder.create

    def fail_on_third_batch(folder, name, content):
        if name == "waves/2":
            raise SystemExit
        original_create(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "create", fail_on_third_batch)
        write_shards(sequences, output_dir, "key", layout)
    original_mtime = (tmp_path / "shard-00000001.bin").stat().st_mtime_ns
    reversed_sequences = sequences.selectExpr("7 - sequence_id AS sequence_id", "ids")
    with pytest.raises(FileExistsError):
        write_shards(reversed_sequences, output_dir, "key", layout)
    shards = write_shards(sequences, output_dir, "key", layout)
    assert (tmp_path / "shard-00000001.bin").stat().st_mtime_ns == original_mtime
    actual = [(slot, ids[0]) for slot, ids in shards.read()]
    assert len(actual) == 8 and actual == collect_tuples(
        shards.index(spark), "slot", "sequence_id"
    )


def test_permutation_is_well_shuffled_and_key_dependent():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()


def test_documents_round_trip_through_shards(spark, many_tasks, tmp_path, ids_of):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, rng.randrange(60))) for i in range(40)]
    rows += [
        (40, None),
        (None, "no id"),
        (41, "twice"),
        (41, "twice"),
        (42, generate_text(rng, 5000)),
    ]
    docs = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "run", "rank", "ids"
    )
    tokenizer = DocumentTokenizer(spark, id_bytes=2)
    layout = ShardLayout(64, 2, 50, pad_id=9)
    sequences = concatenate_documents(docs, tokenizer, 64, run_docs=16)
    repartitioned_sequences = concatenate_documents(
        docs.repartition(5), tokenizer, 64, run_docs=16
    )
    assert collect_tuples(repartitioned_sequences) == collect_tuples(sequences)
    written_shards = write_shards(
        add_conflicting_columns(sequences, "slot", "shard"),
        str(tmp_path),
        "key",
        layout,
    )

    shards = Shards.open(str(tmp_path))
    assert shards == written_shards and shards.count > 4
    records = dict(shards.read())
    tokens_by_doc = defaultdict(list)
    index = sorted(
        collect_dicts(shards.index(spark)), key=lambda row: row["sequence_id"]
    )
    slots = FeistelPermutation(shards.sequences, "key").forward(
        np.arange(shards.sequences)
    )
    assert [row["slot"] for row in index] == slots.tolist()
    for row in index:
        ids = np.fromfile(
            shards.path(row["shard"]), "<u2", 64, offset=row["byte_offset"]
        )
        assert (
            ids.tobytes() == records[row["slot"]]
            and (ids[row["n_tokens"] :] == 9).all()
        )
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise([*row["offsets"], row["n_tokens"]])
        ):
            tokens_by_doc[doc_id] += ids[start:end].tolist()
    assert tokens_by_doc == {
        doc_id: ids_of(text) * (1 + (doc_id == 41)) for doc_id, text in rows
    }
    assert list(shards.read(first_slot=73)) == list(records.items())[73:]
    assert collect_tuples(shards.records(spark)) == list(records.items())
    with pytest.raises(FileExistsError):
        write_shards(sequences, str(tmp_path), "another key", layout)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(0, b""), (0, b"")], "repeated or missing"),
        ([(0, b""), (None, b"")], "must lie between"),
        ([(0, bytes(12))], "do not fit"),
    ],
)
def test_invalid_sequences_raise_without_writing_manifest(
    spark, tmp_path, rows, complaint
):
    with pytest.raises(Exception, match=complaint):
        write_shards(
            make_df(spark, SEQUENCES_SCHEMA, rows), str(tmp_path), "key", ShardLayout(2)
        )
    assert not (tmp_path / "manifest.json").exists()


def test_null_token_ids_are_written_as_padding(spark, tmp_path):
    shards = write_shards(
        make_df(spark, SEQUENCES_SCHEMA, [(0, None)]),
        str(tmp_path),
        "k",
        ShardLayout(2),
    )
    assert list(shards.read()) == [(0, bytes(8))]


def test_empty_input_writes_no_shards(spark, tmp_path):
    sequences = concatenate_documents(documents(spark, []), DocumentTokenizer(spark))
    shards = write_shards(sequences, str(tmp_path), "key")
    assert (
        shards.count
        == shards.index(spark).count()
        == shards.records(spark).count()
        == 0
    )


def test_sample_data_fills_every_slot(spark, ids_of):
    rows = collect_dicts(queries.training_slots(spark, get_data_dir("sf0.001")))
    docs = read_sample_table("documents", "sf0.001")
    assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    assert sum(row["n_tokens"] for row in rows) == sum(
        len(ids_of(doc["text"])) for doc in docs
    )
