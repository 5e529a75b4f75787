"""Document tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rental_lake.llm.batches import Ragged
from rental_lake.llm.chunks import ChunkEncoder


def get_default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class DocumentTokenizer:
    """Encode each text as token ids followed by ``end_id``. Null or empty text yields only that id.

    Ids are unsigned, little-endian and ``id_bytes`` wide. The vocabulary file is read on the
    driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        end_id: int = 1,
        id_bytes: int = 4,
    ):
        definition = Path(path or get_default_vocabulary_path()).read_text(
            encoding="utf-8"
        )
        self.end_id = end_id
        self.dtype = np.dtype(f"<u{id_bytes}")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        if max_id > np.iinfo(self.dtype).max:
            raise ValueError(f"The id {max_id} does not fit in {id_bytes} bytes.")
        self.compact_dtype = np.min_scalar_type(max_id)
        self._definition = spark.sparkContext.broadcast(definition)

    def __call__(self, texts: pa.Array) -> Ragged:
        ids = self.compact(texts)
        return Ragged(ids.values.astype(self.dtype, copy=False), ids.offsets)

    def compact(self, texts: pa.Array) -> Ragged:
        """Tokenize to the smallest dtype that fits every id, to reduce storage and shuffle size."""
        ids = _build_encoder(self._definition.value, self.compact_dtype)(texts)
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(ids_with_eos, ids.offsets + np.arange(len(ids.offsets)))


@lru_cache(maxsize=1)
def _build_encoder(definition: str, dtype: np.dtype) -> Callable[[pa.Array], Ragged]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            row.ids
            for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_unchunked(texts: pa.Array) -> Ragged:
        rows = encode(texts.fill_null("").to_pylist())
        return Ragged.from_rows([np.array(row, dtype) for row in rows])

    return (
        ChunkEncoder(encode, dtype)
        if _supports_chunked_encoding(definition)
        else encode_unchunked
    )


def _supports_chunked_encoding(definition: str) -> bool:
    """Return True if tokens cannot cross chunk boundaries, as in standard byte-level BPE."""
    config = json.loads(definition)
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and all(
            re.fullmatch(r"<\S+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
