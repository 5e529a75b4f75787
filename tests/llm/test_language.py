import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from rental_lake.llm import queries
from rental_lake.llm.language import fit_language_model, identify_language
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import get_data_dir, make_df, collect_dicts, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, one of which has two scripts and 20% mislabelled rows."""
    rng = random.Random(1)
    style_labels = (
        [("north", "no")] * 5
        + [("south", "so"), ("east", "so")] * 2
        + [("north", "so")]
    )
    rows = [
        (generate_text(rng, int(2 ** rng.uniform(1, 8)), style), lang)
        for style, lang in style_labels * 60
    ]
    rows += [(None, "no"), ("", "so"), ("123", "digits"), ("unlabelled", None), rows[0]]
    labelled = add_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows), "rank", "score", "band"
    )
    return fit_language_model(labelled, sample_per_language=200)


def test_identifies_each_script_despite_label_noise(model):
    rng = random.Random(2)
    assert set(model.languages) == {"no", "so"}
    for style, lang in [("north", "no"), ("south", "so"), ("east", "so")]:
        predictions = [
            model.predict(generate_text(rng, rng.randint(5, 900), style))
            for _ in range(60)
        ]
        assert {
            (predicted, rejected) for predicted, _, rejected, *_ in predictions
        } == {(lang, False)}


def test_rejects_text_far_from_all_centroids(model):
    for text in ["αυτό είναι ένα άλλο αλφάβητο " * 9, "wyx pwq xyw qqp wpy " * 30]:
        language, score, rejected, *_ = model.predict(text)
        assert language in model.languages and score < 0.3 and rejected


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    assert (
        model.predict(
            f"{generate_text(rng, 3000, 'south')} {generate_text(rng, 60_000)}"
        )[0]
        == "no"
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(4), 300_000)
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 34 😀",
            long_text,
            long_text[:300].upper(),
            long_text[:300].upper(),
        ],
    )
    result = identify_language(
        add_conflicting_columns(docs, "score", "result", "letters"), model
    )
    assert collect_tuples(
        result, "doc_id", "lang_pred", "rejected", "result", "letters"
    ) == [
        (doc_id, *(("und", True) if doc_id < 3 else ("no", False)), "theirs", "theirs")
        for doc_id in range(6)
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    result = identify_language(documents(spark, ["words", "42"]), model)
    assert collect_tuples(result.drop("text")) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]
    assert identify_language(documents(spark, []), model).count() == 0


def test_accuracy_on_held_out_sample_documents(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_table("documents")}
    rows = collect_dicts(queries.document_languages(spark, get_data_dir("sf0.01")))
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row["rejected"] for row in rows) <= 0.01 * len(rows)


def test_checksum_does_not_change_short_text_prediction(spark):
    sentence = "the weather is there"
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, [(sentence, "en")] * 5))
    # The checksum is synthetic test data.
    checksum = "0cf1bbc7ab3b2ddebadc8bed1ed8cafe"
    assert model.predict(f"{sentence} {checksum}") == model.predict(sentence)
    language, _, rejected, *_ = model.predict(checksum)
    assert (language, rejected) == ("en", True)


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(5)
    styles = ["north", "south", "east"]
    rows = [(generate_text(rng, 30, style), style) for style in styles * 8]

    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        )

    def l2_normalize(weights):
        return Counter(
            {ngram: w / math.hypot(*weights.values()) for ngram, w in weights.items()}
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: math.sqrt(count) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    doc_freq = Counter(ngram for text, _ in rows for ngram in count_ngrams(text))
    sums = {
        s: sum((vectorize(text) for text, lang in rows if lang == s), Counter())
        for s in styles
    }
    centroids = {style: l2_normalize(weights) for style, weights in sums.items()}
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), centroids_per_language=1
    )
    for style in styles * 5:
        text = f"{generate_text(rng, 20, style)} {generate_text(rng, 3)}"
        weights = vectorize(text).items()
        cosines = {
            s: sum(w * centroid[g] for g, w in weights)
            for s, centroid in centroids.items()
        }
        language, score, *_ = model.predict(text)
        # The tolerance allows for a few n-gram hash collisions.
        assert (language, score) == (
            style,
            pytest.approx(max(cosines.values()), abs=0.01),
        )


def test_supports_many_languages_and_breaks_ties_alphabetically(spark):
    rng = random.Random(6)
    alphabets = {
        f"{n:03d}": [chr(0x4E00 + 5 * n + i) for i in range(5)] for n in range(300)
    }
    rows = [
        ("".join(rng.choices(alphabet, k=40)), lang)
        for lang, alphabet in list(alphabets.items()) * 4
    ]
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*rows, ("twins", "b"), ("twins", "a")])
    )
    assert all(
        model.predict("".join(alphabet))[0] == lang
        for lang, alphabet in alphabets.items()
    )
    assert model.predict("twins")[0] == "a"


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    docs = spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    relabelled = expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs.withColumn("lang", relabelled).write.parquet(f"{tmp_path}/documents.parquet")
    expected = collect_tuples(
        queries.document_languages(spark, get_data_dir("sf0.001"))
    )
    assert collect_tuples(queries.document_languages(spark, str(tmp_path))) == expected
