"""Entry points that each apply a corpus operator to a full table in an input directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from rental_lake.llm.collocations import mine_collocations
from rental_lake.llm.decontamination import find_benchmark_items
from rental_lake.llm.embedding_dedup import group_similar_embeddings
from rental_lake.llm.identifiers import IDENTIFIER_KINDS
from rental_lake.llm.jaccard import group_near_duplicates
from rental_lake.llm.language import fit_language_model, identify_language
from rental_lake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from rental_lake.llm.packing import pack_mixture, with_checksums
from rental_lake.llm.secret_scan import scan_secrets, train_default_filter
from rental_lake.llm.tokens import DocumentTokenizer
from rental_lake.llm.training_order import (
    ShardLayout,
    concatenate_documents,
    write_shards,
)
from rental_lake.llm.web_archives import read_index, read_records, write_packages
from rental_lake.sources.scratch import create_scratch_folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into mixed-source sequences and return the position of each piece."""
    docs = _table(spark, data_dir, "documents")
    return with_checksums(pack_mixture(docs, DocumentTokenizer(spark))).drop("ids")


def training_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards, then read back one row per sequence."""
    layout = ShardLayout(id_bytes=2)
    tokenizer = DocumentTokenizer(spark, id_bytes=layout.id_bytes)
    docs = _table(spark, data_dir, "documents")
    sequences = concatenate_documents(docs, tokenizer, layout.length)
    shards = write_shards(
        sequences,
        output_dir or create_scratch_folder(spark, "shards"),
        "epoch 0",
        layout,
    )
    checksums = shards.records(spark).select("slot", crc32("ids").alias("record_crc32"))
    columns = (
        "sequence_id",
        "slot",
        "shard",
        "byte_offset",
        "n_tokens",
        "record_crc32",
        "doc_ids",
    )
    # Without the hint, Spark estimates the records' size from the shard list and broadcasts them.
    return shards.index(spark).join(checksums.hint("merge"), "slot").select(*columns)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum distance."""
    docs, benchmark = (
        _table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        "contaminated",
        _count(col("benchmark_items")).alias("n_items"),
        array_join("benchmark_items.item_id", ",").alias("item_ids"),
        array_min("benchmark_items.distance").alias("least_distance"),
        array_max("benchmark_items.item_words").alias("most_item_words"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~col("held_out")))
    predictions = identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    grouped = group_similar_embeddings(_table(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages in ZIP packages, then read back one row per record."""
    pages = _table(spark, data_dir, "pages")
    packages = write_packages(
        pages, output_dir or create_scratch_folder(spark, "archives"), datetime.now(UTC)
    )
    records = read_records(read_index(packages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans, and text if redacted."""
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    spans = transform(
        secrets, lambda secret: concat_ws(":", secret["start"], secret["end"])
    )
    return scan_secrets(
        _table(spark, data_dir, "documents"), train_default_filter(spark)
    ).select(
        "doc_id",
        _count(col("findings")).alias("n_candidates"),
        _count(secrets).alias("n_secrets"),
        array_join(spans, ",").alias("spans"),
        when(size(secrets) > 0, col("redacted")).alias("changed_text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and group at a Jaccard threshold of 0.8."""
    grouped = group_near_duplicates(_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def cohesive_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations among those occurring at least 100 times."""
    return mine_collocations(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of the remaining text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count(items: Column) -> Column:
    return size(items).cast("bigint")
