"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector over its hashed character 1- to 3-grams. Each
language is clustered so that different scripts or registers are not averaged into one centroid. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected if
it scores much lower than that language's training texts of similar length.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rental_lake.llm.batches import slices, count_unique_values
from rental_lake.llm.runtime import (
    ship_library,
    text_or_empty,
    to_valid_utf8,
    with_struct_fields,
)
from rental_lake.sources.scratch import materialize

UNDETERMINED_LANG = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_CODE_POINT_LIMIT = 0x40000
_CLUSTERING_PASSES = 8
_MIN_TEXTS_PER_BAND = 5
# Matches a key, checksum or serial number, starting at its first digit.
_ALPHANUMERIC_CODE_PATTERN = re.compile(r"[0-9][0-9A-Za-z]*")

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, centroid int, letters bigint"
)
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "centroid": pa.int32(),
        "letters": pa.int64(),
    }
)

SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to 0."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    code_points = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(code_points, np.uint32)


def _extract_letters(text: str) -> np.ndarray:
    """Return lowercase letter code points, with a single 0 delimiting each word on both sides.

    Letters in alphanumeric codes carry no language signal, so they are used only if the text has no
    other letters. Text without letters returns an empty array.
    """
    if any(map(str.isalpha, cleaned_text := _ALPHANUMERIC_CODE_PATTERN.sub(" ", text))):
        text = cleaned_text
    elif not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    code_points = _build_case_folding_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    keep_mask = np.ones(len(code_points), bool)
    np.logical_or(code_points[1:], code_points[:-1], out=keep_mask[1:])
    return code_points[keep_mask]


def _count_ngrams(letters: np.ndarray) -> SparseVector:
    hashes = np.ones(len(letters) + 1, np.uint32)
    features = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
        features.append(hashes >> (32 - _FEATURE_BITS))
    return count_unique_values(np.concatenate(features))


def _compute_tfidf_vector(letters: np.ndarray, idf: np.ndarray) -> SparseVector:
    """Compute the L2-normalised TF-IDF vector.

    Square-root scaling dampens frequent n-grams consistently across text lengths.
    """
    features, counts = _count_ngrams(letters)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    for row_slice in slices(texts):
        yield from texts[row_slice].to_pylist()


class Centroids:
    """Sparse unit vectors indexed by feature. Each language stores only its observed n-grams."""

    def __init__(self, vectors: Sequence[SparseVector]):
        features = np.concatenate(
            [np.empty(0, np.uint16), *(indices for indices, _ in vectors)]
        )
        weights = np.concatenate(
            [np.empty(0, np.float32), *(values for _, values in vectors)]
        )
        centroid_ids = np.repeat(
            np.arange(len(vectors), dtype=np.int32), [len(v[0]) for v in vectors]
        )
        order = np.argsort(features, kind="stable")
        self._count = len(vectors)
        self._owners = centroid_ids[order]
        self._weights = weights[order]
        self._sizes = np.bincount(features, minlength=_NUM_FEATURES)
        self._ends = self._sizes.cumsum()

    def cosines(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self._sizes.take(features)
        indices = np.repeat(self._ends.take(features) - sizes.cumsum(), sizes)
        indices += np.arange(len(indices))
        products = self._weights.take(indices) * np.repeat(weights, sizes)
        return np.bincount(self._owners.take(indices), products, self._count)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, their language labels, and per-language rejection thresholds by text length."""

    idf: np.ndarray
    centroids: Centroids
    languages: Sequence[str]
    floors: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float, bool, int | None, int]:
        """Return a text's language, cosine score, rejection flag, nearest centroid and length."""
        letters = _extract_letters(text)
        if not len(letters) or not self.languages:
            return UNDETERMINED_LANG, 0.0, not len(letters), None, len(letters)
        cosines = self.centroids.cosines(*_compute_tfidf_vector(letters, self.idf))
        nearest = int(cosines.argmax())
        language = self.languages[nearest]
        score = min(float(cosines[nearest]), 1.0)
        threshold = np.interp(len(letters), *self.floors.get(language, ([0], [0])))
        return language, score, bool(score < threshold), nearest, len(letters)


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    deviations: float = 4.0,
    tolerance: float = 0.3,
) -> LanguageModel:
    """Fit a language identification model on ``labelled`` (text, lang).

    Document frequencies and rejection thresholds are computed from all rows. Only clustering uses a
    sample, of at most ``sample_per_language`` distinct texts selected by hash. A text is rejected
    if its cosine similarity is below the median for its language and length by more than both
    ``deviations`` standard deviations and the fraction ``tolerance`` of that median.

    Rows with no language or no letters are ignored. Duplicate rows each count in the statistics.
    Empty input produces a model with no languages. Any number of languages is supported; the model
    is broadcast to every executor, and each centroid takes 8 bytes per n-gram, up to 512 KB.
    """
    ship_library(labelled.sparkSession)
    training_df = labelled.select(
        [to_valid_utf8(name).alias(name) for name in ("text", "lang")]
    ).dropna()
    idf = _compute_idf(training_df)
    vectors, languages = _fit_centroids(
        _sample_per_language(training_df, sample_per_language),
        idf,
        centroids_per_language,
    )
    model = LanguageModel(idf, Centroids(vectors), languages)
    prediction_counts = _aggregate_predictions(training_df, model)
    selected_ids = _select_centroids(model, prediction_counts)
    if len(selected_ids) < len(languages):
        centroids = Centroids([vectors[i] for i in selected_ids])
        model = LanguageModel(idf, centroids, [languages[i] for i in selected_ids])
        prediction_counts = _aggregate_predictions(training_df, model)

    thresholds = {language: ([0.0], [0.0]) for language in model.languages}
    for (language, band), scores in prediction_counts[
        prediction_counts["is_right"]
    ].groupby(["lang_pred", "band"]):
        if scores["count"].sum() >= _MIN_TEXTS_PER_BAND:
            # Use quantiles, since the outliers to reject would skew a mean and standard deviation.
            p16, median = np.quantile(
                scores["score"],
                [0.16, 0.5],
                weights=scores["count"],
                method="inverted_cdf",
            )
            lengths, min_scores = thresholds[language]
            lengths.append(1.5 * 2**band)
            min_scores.append(
                median - max(deviations * (median - p16), tolerance * median)
            )
    return replace(model, floors=thresholds)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected``, using only the full text.

    Rejected texts still report their nearest language, and ties are broken alphabetically. Text
    that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model with no
    languages labels all other texts ``und`` too, without rejecting them. No shuffle is required.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model, text), ["lang_pred", "score", "rejected"]
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.predict, _iter_texts(texts)),
            _PREDICTION_ARROW_TYPE,
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return predict.asNondeterministic()(text_or_empty(text))


def _compute_idf(training_df: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra entry after the last feature holds the document count.
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            for letters in map(_extract_letters, _iter_texts(batch["text"])):
                counts[_count_ngrams(letters)[0]] += 1
                counts[_NUM_FEATURES] += len(letters) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = training_df.select("text").mapInArrow(
        count_document_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (
        1 + np.log((1 + counts[_NUM_FEATURES]) / (1 + counts[:_NUM_FEATURES]))
    ).astype(np.float32)


def _sample_per_language(training_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` texts per language, taking those with the lowest hashes.

    The cutoff comes from a log-scale histogram of the hashes, so no task sorts a whole language.
    """
    rank = shiftrightunsigned(xxhash64("text"), 1)
    ranked = training_df.where(col("text").rlike(r"\p{L}")).withColumn("rank", rank)
    cumulative_count = F.sum("texts").over(
        Window.partitionBy("lang").orderBy("highest")
    )
    cutoffs = (
        ranked.select("lang", "rank")
        .distinct()
        .groupBy("lang", floor(8 * log2("rank")))
        .agg(*map(expr, ["count(*) texts", "min(rank) lowest", "max(rank) highest"]))
        .withColumn("within", when(cumulative_count <= sample_size, col("highest")))
        .groupBy("lang")
        .agg(coalesce(F.max("within"), F.min("lowest")).alias("cutoff"))
    )
    return ranked.join(materialize(cutoffs), "lang").where("rank <= cutoff").distinct()


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int
) -> tuple[list[SparseVector], list[str]]:
    def cluster_texts(texts: pa.Table) -> pa.Table:
        sorted_texts = texts.sort_by("rank")["text"].combine_chunks()
        centroids = _spherical_k_means(
            [
                _compute_tfidf_vector(_extract_letters(t), idf)
                for t in _iter_texts(sorted_texts)
            ],
            k,
        )
        return pa.table(
            {
                "lang": texts["lang"][: len(centroids)],
                "features": [
                    np.flatnonzero(centroid).astype(np.uint16).tobytes()
                    for centroid in centroids
                ],
                "weights": [
                    centroid[centroid != 0].tobytes() for centroid in centroids
                ],
            }
        )

    schema = "lang string, features binary, weights binary"
    rows = sorted(sample.groupBy("lang").applyInArrow(cluster_texts, schema).collect())
    vectors = [
        (np.frombuffer(f, np.uint16), np.frombuffer(w, np.float32)) for _, f, w in rows
    ]
    return vectors, [row.lang for row in rows]


def _spherical_k_means(vectors: list[SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit centroids as rows, initialised by round-robin assignment.

    Clusters under a fifth of the balanced size are dropped, so outliers get no centroid to match.
    """
    assignments = np.arange(len(vectors)) % k
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[5 * k * np.bincount(assignments, minlength=k) >= len(vectors)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids


def _aggregate_predictions(
    training_df: DataFrame, model: LanguageModel
) -> pd.DataFrame:
    """Count predictions by centroid, correctness, log2 length band and score to two decimals."""
    return (
        with_struct_fields(training_df, _predict_language(training_df, model, "text"))
        .groupBy(
            "centroid",
            "lang_pred",
            (col("lang") == col("lang_pred")).alias("is_right"),
            floor(log2("letters")).alias("band"),
            F.round("score", 2).alias("score"),
        )
        .count()
        .toArrow()
        .to_pandas()
    )


def _select_centroids(
    model: LanguageModel, prediction_counts: pd.DataFrame
) -> list[int]:
    """Return the indices of the centroids to keep, based on cluster purity.

    Centroids that mostly match other languages, as mislabelled clusters do, are dropped. Every
    language keeps at least its purest centroid.
    """
    counts = prediction_counts.assign(
        right=prediction_counts["count"] * prediction_counts["is_right"]
    ).groupby("centroid")
    purity = counts["right"].sum() / counts["count"].sum()
    purity = purity.reindex(range(len(model.languages)), fill_value=0.0)
    max_purity = purity.groupby(np.array(model.languages)).transform("max")
    return np.flatnonzero(purity >= max_purity.clip(upper=0.5)).tolist()
