"""Detect credentials in text, using a random forest to filter out false positives.

High-recall patterns extract candidates, most of which are checksums, placeholders or long
identifiers. A random forest trained with Spark ML on labelled findings classifies them. Each
document's candidates are scored in place, so a scan needs no shuffle and does not send the full
text to Python.
"""

from collections.abc import Iterator, Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    expr,
    get,
    length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rental_lake.functions.arrays import prevent_inlining
from rental_lake.llm.runtime import (
    map_to_rows,
    ship_library,
    unique_column_name,
    text_or_empty,
)
from rental_lake.llm.secret_features import features, load_vocabulary_words
from rental_lake.llm.spans import slice_paged_text, let, matches, pages, replace_spans
from rental_lake.llm.starter_findings import generate_synthetic_findings
from rental_lake.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)


@dataclass(frozen=True)
class CredentialPattern:
    """A credential format, defined by regexes for its prefix (``lead``) and its ``value``.

    ``cue`` is a cheaper prefilter regex that matches any text containing a full match.
    """

    cue: str
    lead: str
    value: str


_ASSIGNMENT_PATTERN = r"[=:]>?[ \t]{0,8}+"
_VALUE_DELIMITERS = r"""\s"',;&<>()"""

# Patterns are matched independently, so that one match cannot hide another nested inside it.
CREDENTIAL_PATTERNS = {
    "key file": CredentialPattern(
        "-----BEGIN",
        "",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?:[^-]++|-(?!----))*+"
        r"-----END [A-Z ]{0,40}-----",
    ),
    "password in a URL": CredentialPattern(
        "://", r"://[^\s:/@]{0,64}+:", r"[^\s/@]{3,}+(?=@)"
    ),
    "in double quotes": CredentialPattern(
        '"', f'{_ASSIGNMENT_PATTERN}"', r'[^"\n]{6,}+(?=")'
    ),
    "in single quotes": CredentialPattern(
        "'", f"{_ASSIGNMENT_PATTERN}'", r"[^'\n]{6,}+(?=')"
    ),
    "assignment": CredentialPattern(
        "[=:]",
        r"[=:](?<!://[^\s:/@]{0,64}:)[ \t]{0,8}+",
        rf"(?!//)[^{_VALUE_DELIMITERS}]{{8,}}+",
    ),
    "inner assignment": CredentialPattern(
        "=", "=", rf"[^{_VALUE_DELIMITERS}=]{{8,}}+={{0,2}}+(?![^{_VALUE_DELIMITERS}])"
    ),
    "element": CredentialPattern("</", r"<[\w:.-]{1,40}+>", r"[^<>\n]{6,}+(?=</)"),
    "long option": CredentialPattern(
        "--", r"""--\w[\w-]{2,40}+[ \t]{1,8}+["']?""", r"""(?!-)[^\s"']{6,}+"""
    ),
    "password option": CredentialPattern(
        " -p", r""" -p ?+["']?""", r"""(?!-)[^\s"']{6,}+"""
    ),
    "web token": CredentialPattern(
        "eyJ", "", r"(?<![\w+/-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    ),
    "long token": CredentialPattern(
        "[0-9]|[A-Z]{2}",
        "",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?(?:[0-9]|[A-Z]{2}))[\w+/-]++",
    ),
}
_BEFORE, _AFTER = 60, 30
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as flat node arrays. Leaf nodes have feature index -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    @classmethod
    def constant(cls, probability: float) -> "Forest":
        return cls(*(np.array([value]) for value in (0, -1, 0.0, 0, 0, probability)))

    @classmethod
    def from_model(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Save the Spark ML model and load its trees from the saved node table."""
        model_path = f"{create_scratch_folder(spark, 'forest')}/model"
        model.save(model_path)
        nodes = (
            spark.read.parquet(f"{model_path}/data")
            .selectExpr("treeID", "nodeData.*")
            .selectExpr(
                "treeID",
                "id",
                "split.featureIndex",
                "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
                "leftChild",
                "rightChild",
                "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS share",
            )
            .toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
        )
        _, node_ids, feature, threshold, left, right, secret_share = map(
            np.array, nodes.columns
        )
        root_idx = np.arange(len(node_ids)) - node_ids
        return cls(
            np.unique(root_idx),
            feature,
            threshold,
            root_idx + left,
            root_idx + right,
            secret_share,
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the fraction of secrets in each row's leaf, averaged over all trees."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], 1)
                <= self.threshold[nodes]
            )
            children = np.where(goes_left, self.left[nodes], self.right[nodes])
            nodes = np.where(is_internal, children, nodes)
        return self.secret_share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Set[str]

    def probabilities(self, findings: pa.StructArray) -> np.ndarray:
        """Return the probability that each finding (value, before, after, path) is a secret."""
        batch_scores = [np.empty(0)]
        for start in range(0, len(findings), _CANDIDATE_BATCH_SIZE):
            batch = findings.slice(start, _CANDIDATE_BATCH_SIZE).to_pylist()
            feature_rows = [
                features(**finding, dictionary=self.dictionary) for finding in batch
            ]
            batch_scores.append(
                self.forest.probabilities(np.array(feature_rows, np.float64))
            )
        return np.concatenate(batch_scores)


def train_secret_filter(
    findings: DataFrame,
    dictionary: Set[str],
    max_findings: int = 100_000,
    num_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on labelled ``findings`` (value, before, after, path, is_secret).

    Samples at most ``max_findings`` rows by hash. Null strings are treated as empty, and unlabelled
    and duplicate findings are dropped. With only one class in the training data, the filter always
    predicts that class; with no training data, it treats every candidate as a secret.
    """
    text_columns = [
        text_or_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled = findings.select(
        struct(*text_columns).alias("finding"), expr("double(is_secret) label")
    )
    row_hash = xxhash64("finding", "label")
    sample = labelled.dropna().distinct().orderBy(row_hash).limit(max_findings)

    def extract_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[float], float]]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield list(
                map(float, features(**row["finding"], dictionary=dictionary))
            ), row["label"]

    with scratch_scope():
        train_df = materialize(
            map_to_rows(
                sample, extract_features, "features array<double>, label double"
            )
        )
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return SecretFilter(
                Forest.constant(1.0 if max_label is None else max_label), dictionary
            )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
    return SecretFilter(Forest.from_model(findings.sparkSession, model), dictionary)


def train_default_filter(
    spark: SparkSession, vocabulary_path: str | None = None
) -> SecretFilter:
    """Train a filter on synthetic findings, using a tokenizer vocabulary as the dictionary."""
    dictionary = load_vocabulary_words(vocabulary_path)
    return train_secret_filter(
        generate_synthetic_findings(spark, dictionary), dictionary
    )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    min_probability: float = 0.5,
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Add each document's ``findings`` and a ``redacted`` copy of its text with secrets masked.

    A finding has a candidate's ``start``, ``end``, ``probability`` and ``is_secret`` flag. It also
    has the ``value``, ``before``, ``after`` and ``path`` needed to label it for
    ``train_secret_filter``, so the column is as sensitive as the secrets themselves.

    Findings may overlap or be nested; overlapping secrets share a single mask.

    Null text stays null and has no findings, and a null path is treated as empty. The
    ``min_probability`` threshold is inclusive. Duplicate rows get identical results, and empty
    input returns no rows.
    """
    ship_library(docs.sparkSession)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(secret_filter)

    @arrow_udf("array<double>")
    def score_candidates(candidates: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(candidates.value_lengths())).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, broadcast_filter.value.probabilities(candidates.flatten())
        )

    def build_finding(candidate: Column, probability: Column) -> Column:
        return (
            candidate["finding"]
            .withField("start", candidate["start"])
            .withField("end", candidate["end"])
            .withField("probability", probability)
            .withField("is_secret", probability >= min_probability)
        )

    text = col(text_col).cast("string")
    candidates_col = unique_column_name(docs, "candidates")
    findings = zip_with(
        candidates_col, score_candidates(col(candidates_col)["finding"]), build_finding
    )
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    return (
        docs.withColumn(
            candidates_col,
            prevent_inlining(_extract_candidates(text, text_or_empty(path_col))),
        )
        .withColumn("findings", prevent_inlining(findings))
        .withColumn("redacted", replace_spans(text, secrets, _mask_secret))
        .drop(candidates_col)
    )


def _mask_secret(secret: Column, unmasked: Column) -> Column:
    return when(unmasked == secret["end"] - secret["start"], "[SECRET]").otherwise("")


def _extract_candidates(text: Column, path: Column) -> Column:
    def match_pattern(pattern: CredentialPattern) -> Column:
        def strip_prefix(match: Column) -> Column:
            value = regexp_replace(match["value"], rf"\A{pattern.lead}", "")
            end = match["end"]
            start = end - length(value)
            return struct(start.alias("start"), end.alias("end"), value.alias("value"))

        spans = transform(matches(text, pattern.lead + pattern.value), strip_prefix)
        return when(text.rlike(pattern.cue), spans).otherwise(array())

    def build_candidate(paged: Column, match: Column) -> Column:
        start, end = match["start"], match["end"]
        finding = struct(
            match["value"].alias("value"),
            slice_paged_text(paged, start - _BEFORE, start).alias("before"),
            slice_paged_text(paged, end, end + _AFTER).alias("after"),
            path.alias("path"),
        )
        return struct(start.alias("start"), end.alias("end"), finding.alias("finding"))

    def add_context(spans: Column) -> Column:
        candidates = let(
            pages(text),
            lambda paged: transform(spans, lambda m: build_candidate(paged, m)),
        )
        return when(size(spans) > 0, candidates).otherwise(array())

    def deduplicate_sorted(spans: Column) -> Column:
        return F.filter(spans, lambda match, i: ~match.eqNullSafe(get(spans, i - 1)))

    return let(
        let(
            sort_array(concat(*map(match_pattern, CREDENTIAL_PATTERNS.values()))),
            deduplicate_sorted,
        ),
        add_context,
    )
