import json
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from rental_lake.llm.training_order import Shards
from rental_lake.sources.scratch import materialize
from tests.llm.corpus import apply_random_edits, generate_text, add_conflicting_columns
from tests.support import make_df, collect_dicts, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_benchmark(spark, data_dir, items):
    benchmark = make_df(spark, "item_id bigint, text string", enumerate(items))
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 150) for doc_id in [*range(30), None]}
    benchmark_item = generate_text(rng, 25)
    texts |= {40: None, 41: "", 42: "αυτό είναι ένα άλλο αλφάβητο " * 30}
    texts |= {50: texts[0], 51: apply_random_edits(rng, texts[1], 1)}
    texts[60] = f"{generate_text(rng, 99)} {apply_random_edits(rng, benchmark_item, 3)}"
    # The token is fake.
    texts[70] = f'{generate_text(rng, 150)} token = "{rng.getrandbits(160):040x}"'
    rows = [
        (i, texts[i], None if i == 2 else "no", None if i == 3 else "web", 7)
        for i in texts
    ]
    conflicting_columns = (
        "rejected",
        "score",
        "digest",
        "contaminated",
        "findings",
        "redacted",
        "carried_1",
    )
    docs = input_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[4]]), *conflicting_columns
    )
    write_benchmark(spark, tmp_path, [benchmark_item])

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [[40, 41, 42], [4, 50, 51], [60], []], strict=True
    ):
        input_ids = Counter(collect_tuples(docs, "doc_id"))
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes, name
        assert input_ids - Counter(collect_tuples(docs, "doc_id")) == Counter(
            zip(dropped_ids)
        ), name
    assert set(collect_tuples(docs, *conflicting_columns)) == {
        ("theirs",) * len(conflicting_columns)
    }

    redacted = texts[70][:-42] + '"[SECRET]"'
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in collect_dicts(docs)
    }
    assert actual == {i: (texts[i], 7) for i in [*range(30), None]} | {
        70: (redacted, len(redacted))
    }
    token_counts = pack(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length")
    assert dict(collect_tuples(token_counts)) == {
        doc_id: len(ids_of(text)) for doc_id, (text, _) in actual.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_each_epoch_contains_all_tokens_of_deduplicated_documents(
    spark, tmp_path, ids_of
):
    rng = random.Random(2)
    texts = [generate_text(rng, 400) for _ in range(20)]
    rows = [
        (i, text, "no", f"site {i % 2}", len(text))
        for i, text in enumerate(texts + texts[:3])
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, [])
    expected = Counter(token for text in texts for token in ids_of(text))
    num_sequences = -(-expected.total() // 2048)
    expected[0] += num_sequences * 2048 - expected.total()

    epochs = []
    for shuffle_key in ("first", "second"):
        paths = str(tmp_path), f"{tmp_path}/work", f"{tmp_path}/{shuffle_key}"
        counts = corpus_pipeline.write_training_set(spark, *paths, shuffle_key)
        assert (counts["language_id"], counts["near_duplicates"]) == (23, 20)
        epochs.append(b"".join(ids for _, ids in Shards.open(paths[-1]).read()))
        assert Counter(np.frombuffer(epochs[-1], "<u4").tolist()) == expected
    assert epochs[0] != epochs[1]
    assert len(list(tmp_path.glob("work/*/*/_SUCCESS"))) == len(counts)


def test_cli_redacts_pii_and_packs_long_texts_and_duplicate_ids(
    spark, tmp_path, ids_of, capsys
):
    rng = random.Random(3)
    texts = [generate_text(rng, 100) for _ in range(12)] + [generate_text(rng, 200_000)]
    # The email address is fake and is preceded by common words.
    texts[0] += " ska dal" * 20 + " someone@example.org"
    rows = [(i // 2, text, "no", "web", len(text)) for i, text in enumerate(texts)]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, [generate_text(rng, 30)])
    paths = {
        "--input": tmp_path,
        "--work-dir": tmp_path / "w",
        "--shards": tmp_path / "shards",
    }
    corpus_pipeline.main(
        [*(f"{option}={path}" for option, path in paths.items()), "--sanitise"]
    )

    counts = json.loads(capsys.readouterr().out)
    assert counts["language_id"] == counts["personal_data"] == len(texts)
    packed = b"".join(ids for _, ids in Shards.open(f"{tmp_path}/shards").read())
    redacted = [text.replace("someone@example.org", "[EMAIL]") for text in texts]
    expected = Counter(token for text in redacted for token in ids_of(text))
    assert Counter(filter(None, np.frombuffer(packed, "<u4").tolist())) == expected
