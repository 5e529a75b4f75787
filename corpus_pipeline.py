"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve their input columns. Each stage's output is checkpointed to storage, so an
executor loss or job restart recomputes at most one stage.

Every stage processes texts without truncation and treats two texts that share an id as separate
documents. Empty input produces empty output.

When run as a script, this also writes the sequences as shuffled training shards.
"""

import argparse
import json
from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rental_lake.llm.decontamination import find_benchmark_items
from rental_lake.llm.jaccard import drop_near_duplicates
from rental_lake.llm.language import fit_language_model, identify_language
from rental_lake.llm.packing import assemble_sequences, pack_mixture, with_checksums
from rental_lake.llm.sanitisation import sanitise
from rental_lake.llm.secret_scan import scan_secrets, train_default_filter
from rental_lake.llm.stages import StageCheckpoints
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.llm.training_order import write_shards
from rental_lake.session import build_session
from rental_lake.sources.scratch import create_scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_extra_columns(stage: Stage) -> Stage:
    """Temporarily rename extra columns so that the stage's operators cannot overwrite them."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        indexed = enumerate(docs.columns)
        aliases = [
            name if name in _DOCUMENT_COLUMNS else f"carried_{i}" for i, name in indexed
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_extra_columns
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches no known language.

    The language model is fitted on the labels in ``docs``, but unlabelled documents can still pass
    the filter. Duplicate rows are either all kept or all dropped.
    """
    return identify_language(docs, fit_language_model(docs)).where(~col("rejected"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping the lowest id."""
    return drop_near_duplicates(docs)


@_preserve_extra_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item. Null and empty texts are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark_items(docs, benchmark).where(~col("contaminated"))


@_preserve_extra_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for modified texts.

    All rows are kept, including duplicates, and null texts remain null.
    """
    return _replace_text(scan_secrets(docs, train_default_filter(spark)), "redacted")


@_preserve_extra_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``mask_secrets``, but for personal identifiers (PII) and terms that disclose them."""
    return _replace_text(sanitise(docs), "sanitised")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, preserving the source mixture per 64 sequences.

    Null text is packed as an empty string, null is treated as its own source, and duplicate rows
    are all included.
    """
    return with_checksums(pack_mixture(docs, DocumentTokenizer(spark)))


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    n_chars = when(col(column) != col("text"), length(column)).otherwise(col("n_chars"))
    return docs.withColumns({"text": col(column), "n_chars": n_chars})


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks with their ids.

    If ``work_dir`` is given, stage outputs are checkpointed there and a later run on the same input
    resumes from them. Empty input produces empty output.
    """
    return _run_stages(
        spark, sf_dir, work_dir or create_scratch_folder(spark, "pipeline"), STAGES
    )[0]


def write_training_set(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str,
    shards_dir: str,
    seed: str,
    mask_pii: bool = False,
) -> dict[str, int]:
    """Run the pipeline, write shards shuffled by ``seed``, and return each stage's row count.

    To write another epoch, pass a new ``seed`` and ``shards_dir``; no stage is recomputed. If
    ``mask_pii`` is set, personal data is masked before packing.
    """
    pii_stages = [("personal_data", mask_personal_data)] if mask_pii else []
    chunks, checkpoints = _run_stages(
        spark, sf_dir, work_dir, [*STAGES[:-1], *pii_stages, STAGES[-1]]
    )
    write_shards(
        checkpoints.advance("sequences", partial(assemble_sequences, chunks)),
        shards_dir,
        seed,
    )
    return checkpoints.rows


def _run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str, stages: Sequence[tuple[str, Stage]]
) -> tuple[DataFrame, StageCheckpoints]:
    docs_path = f"{sf_dir}/documents.parquet"
    benchmark_path = f"{sf_dir}/benchmark.parquet"
    checkpoints = StageCheckpoints(spark, work_dir, [docs_path, benchmark_path])
    docs = spark.read.parquet(docs_path)
    for name, stage in stages:
        docs = checkpoints.advance(name, partial(stage, spark, docs, sf_dir))
    return docs, checkpoints


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--work-dir", required=True, help="shared folder for the stages' results"
    )
    parser.add_argument(
        "--shards", required=True, help="new shared folder for the shards"
    )
    parser.add_argument(
        "--key", default="epoch 0", help="any text; it decides the training order"
    )
    parser.add_argument(
        "--sanitise", action="store_true", help="also mask personal data"
    )
    args = parser.parse_args(argv)
    dirs = args.input, args.work_dir, args.shards
    row_counts = write_training_set(build_session(), *dirs, args.key, args.sanitise)
    print(json.dumps(row_counts, indent=2))


if __name__ == "__main__":
    main()
