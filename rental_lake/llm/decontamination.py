"""Detect benchmark contamination in documents with word-level approximate string matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one segment unchanged. Only the windows around these exact hits are verified,
using the bit-parallel edit distance of Myers (1999), and there are no false negatives.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    exists,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from rental_lake.functions.arrays import coalesce_to_empty_array
from rental_lake.llm.batches import Ragged, slices
from rental_lake.llm.chunks import ChunkEncoder
from rental_lake.llm.runtime import ship_library, unique_column_name, text_or_empty
from rental_lake.sources.scratch import materialize

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_WORD_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES_PER_ITEM = 64
_MATCHES_TYPE = "array<struct<item_id: bigint, distance: int, item_words: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "item_words": pa.int32()})
)

_Hits = dict[int, list[int]]


def tokenize_words(text: str) -> list[str]:
    """Split text into NFKC-normalized, case-folded words, dropping punctuation and whitespace."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Bit i of ``v_pos`` and ``v_neg`` marks a positive or negative vertical delta from row i to row
    i + 1 in the current column of the edit distance matrix.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = diag_zero & (h_pos << 1) & full_mask
    return min_distance


class BenchmarkIndex:
    """Benchmark items encoded as word ids and indexed by segment hash."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        self._vocabulary: dict[str, int] = {}
        item_ids = defaultdict(list)
        for item_id, text in items:
            if word_ids := tuple(map(self._enter, tokenize_words(text))):
                item_ids[word_ids].append(item_id)
        self._patterns = list(item_ids)
        self._item_ids = list(item_ids.values())
        rate = Fraction(str(error_rate))
        self._budgets = [int(len(pattern) * rate) for pattern in self._patterns]

        self._pieces: dict[int, list[tuple[int, int]]] = {}
        self._piece_sizes: set[int] = set()
        for item_idx, (pattern, max_edits) in enumerate(
            zip(self._patterns, self._budgets)
        ):
            for start, end in pairwise(
                len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                self._pieces.setdefault(_hash_words(pattern[start:end]), []).append(
                    (item_idx, start)
                )
                self._piece_sizes.add(end - start)
        # Prefilter: a sparse lookup table of hash prefixes rejects nearly all text positions.
        self._shift = 64 - min(len(self._pieces).bit_length() + 10, 26)
        self._may_be_piece = np.zeros(1 << (64 - self._shift), bool)
        self._may_be_piece[
            [segment_hash >> self._shift for segment_hash in self._pieces]
        ] = True

    def _enter(self, word: str) -> int:
        return self._vocabulary.setdefault(word, len(self._vocabulary) + 2)

    def encoder(self) -> ChunkEncoder:
        """Return an encoder for the benchmark vocabulary. Out-of-vocabulary words map to id 1."""
        get_id = self._vocabulary.get
        return ChunkEncoder(
            lambda texts: (
                [get_id(word, 1) for word in tokenize_words(text)] for text in texts
            ),
            "u4",
        )

    def search(self, texts: Ragged) -> list[list[tuple[int, int, int]]]:
        """Return the (item_id, distance, item_words) of every matching item for each text."""
        return [
            list(self._verify(*pair)) for pair in zip(texts.rows(), self._hits(texts))
        ]

    def _verify(
        self, word_ids: np.ndarray, hits: _Hits
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the candidate items that match within their maximum edit distance.

        Items are verified one at a time because thousands of them may share a common segment.
        """
        hits_by_item = defaultdict(list)
        for segment_hash, positions in hits.items():
            for item_idx, offset in self._pieces[segment_hash]:
                hits_by_item[item_idx].append((offset, positions))
        for item_idx, item_hits in hits_by_item.items():
            pattern, max_edits = self._patterns[item_idx], self._budgets[item_idx]
            starts = {
                pos - offset for offset, positions in item_hits for pos in positions
            }
            distance = max_edits + 1
            for start, end in _merge_candidate_windows(starts, len(pattern), max_edits):
                window = word_ids[start:end].tolist()
                # Lower bound: each item word missing from the window costs at least one edit.
                if len(set(pattern).difference(window)) < distance:
                    distance = min(distance, substring_edit_distance(pattern, window))
            if distance <= max_edits:
                yield from (
                    (item_id, distance, len(pattern))
                    for item_id in self._item_ids[item_idx]
                )

    def _hits(self, texts: Ragged) -> list[_Hits]:
        """For each text, map the hash of every exactly matching segment to its positions."""
        hits: list[_Hits] = [{} for _ in texts.sizes]
        hashes = np.zeros(len(texts.values) + 1, np.uint64)
        for size in range(1, max(self._piece_sizes, default=0) + 1):
            hashes = (hashes[:-1] + texts.values[size - 1 :]) * np.uint64(
                _HASH_MULTIPLIER
            )
            if size not in self._piece_sizes:
                continue
            starts = np.flatnonzero(
                self._may_be_piece[(hashes >> self._shift).view(np.int64)]
            )
            rows = np.searchsorted(texts.offsets, starts, "right") - 1
            positions = starts - texts.offsets[rows]
            for segment_hash, row, pos in zip(
                hashes[starts].tolist(), rows.tolist(), positions.tolist()
            ):
                if segment_hash in self._pieces:
                    hits[row].setdefault(segment_hash, []).append(pos)
        return hits


def _hash_words(word_ids: Iterable[int]) -> int:
    value = 0
    for word_id in word_ids:
        value = (value + word_id) * _HASH_MULTIPLIER % (1 << 64)
    return value


def _merge_candidate_windows(
    starts: Iterable[int], size: int, max_edits: int
) -> list[list[int]]:
    """Return an item's candidate windows, merging overlaps so that no word is compared twice."""
    merged: list[list[int]] = []
    for start in sorted(starts):
        if merged and start - max_edits <= merged[-1][1]:
            merged[-1][1] = start + size + max_edits
        else:
            merged.append([max(start - max_edits, 0), start + size + max_edits])
    return merged


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 1,
    block_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``benchmark_items`` (item_id, distance, item_words) and ``contaminated`` to ``docs``.

    ``benchmark`` has the columns item_id and text. An item of n words matches if some span of the
    document is within ``error_rate`` * n word insertions, deletions or substitutions of it. All
    matching items are listed, regardless of length. A document is ``contaminated`` if any of them
    has at least ``min_words`` words; raise this if short items like "yes" cause false positives.

    The benchmark's size is computed first, and it is broadcast in blocks of about ``block_bytes``,
    with one pass over the documents per block. Only the matches from earlier passes are
    materialized, and they are joined once to the final pass.

    Null, empty and wordless texts never match, in either input. Duplicate documents get identical
    results, and duplicate benchmark rows are dropped. Identical items with different or null ids
    are all listed, sorted by id. If the benchmark is empty, no document is contaminated.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1.")
    ship_library(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 0
    )
    num_blocks = max(1, -(-total_bytes // block_bytes))

    def match_block(block: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        return _match_benchmark_items(
            docs, BenchmarkIndex(block_items.collect(), error_rate), text_col
        )

    def materialize_matches(block: int) -> DataFrame:
        return materialize(
            docs.select(
                digest.alias(join_key), explode(match_block(block)).alias("item")
            )
        )

    digest = md5(text_or_empty(text_col))
    join_key = unique_column_name(docs, "key")
    prior_col = unique_column_name(docs, "seen")
    search_docs, matches = docs, match_block(0)
    if num_blocks > 1:
        prior_matches = reduce(
            DataFrame.union, map(materialize_matches, range(1, num_blocks))
        )
        matches_by_digest = materialize(
            prior_matches.groupBy(join_key).agg(collect_set("item").alias(prior_col))
        )
        search_docs = docs.join(matches_by_digest, digest == col(join_key), "left")
        matches = concat(matches, coalesce_to_empty_array(col(prior_col)))
    is_contaminated = exists(
        "benchmark_items", lambda item: item["item_words"] >= min_words
    )
    annotated_docs = search_docs.withColumn(
        "benchmark_items", sort_array(matches)
    ).drop(join_key, prior_col)
    return annotated_docs.withColumn("contaminated", is_contaminated)


def _match_benchmark_items(
    docs: DataFrame, index: BenchmarkIndex, text_col: str
) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(_MATCHES_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = broadcast_index.value.encoder()
        for texts in batches:
            parts = (
                broadcast_index.value.search(encode(texts[rows]))
                for rows in slices(texts)
            )
            yield pa.array(
                [matches for part in parts for matches in part], _MATCHES_ARROW_TYPE
            )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return search.asNondeterministic()(text_or_empty(text_col))
