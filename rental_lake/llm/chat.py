"""Render conversations as training text that is verified to parse back into the same turns.

A message containing template markers could terminate its own turn or inject another. The rendered
text is therefore parsed again, and the first turn that fails the round trip is escaped. This
repeats until all turns match. Text without such a conflict is never changed.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, isnotnull
from pyspark.sql.types import StructType

from rental_lake.llm.batches import slice_batches
from rental_lake.llm.runtime import map_to_rows, text_or_empty

_FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, part int, is_whole boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, n_escaped int"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_escaped bigint"
)


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Defines the grammar of a chat format and renders and parses its turns.

    ``role_markers`` maps each role to its opening and closing markers. Other roles are rendered as
    ``other[0]`` role ``other[1]`` text ``other[2]``. ``reserved`` lists the tokenizer's remaining
    special tokens, which must not appear in message text.

    Escaping inserts a backslash after a marker's first character. Text that already looks like an
    escaped marker gets an additional backslash, so escaping is always reversible.
    """

    def __init__(
        self,
        role_markers: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ):
        self._frames = dict(role_markers)
        self._other = other
        self._roles = {opener: role for role, (opener, _) in role_markers.items()}
        markers = sorted({*chain(*role_markers.values()), *other, *reserved})
        if len(self._roles) < len(role_markers) or other[0] in self._roles:
            raise ValueError("Each role needs an opening marker of its own.")
        if any(len(m) < 2 or "\\" in m for m in markers) or _markers_can_overlap(
            markers
        ):
            raise ValueError(
                "Markers need two characters or more, no backslash and no overlap."
            )
        self._marker = re.compile("|".join(map(re.escape, markers)))
        self._lookalike = re.compile(
            "|".join(rf"{re.escape(m[0])}\\*{re.escape(m[1:])}" for m in markers)
        )

    def escape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, turn: Turn, escaped: bool = False) -> str:
        role, text = map(self.escape, turn) if escaped else turn
        if turn.role in self._frames:
            opener, closer = self._frames[turn.role]
            return opener + text + closer
        opener, separator, closer = self._other
        return opener + role + separator + text + closer

    def parse(self, rendered: str) -> Iterator[tuple[Turn, int, int]]:
        """Yield each turn with its text's start and end offsets. Stop at the first syntax error."""
        markers = self._marker.finditer(rendered)
        position = 0
        while (opener := next(markers, None)) and opener.start() == position:
            if opener[0] in self._roles:
                role, start = self._roles[opener[0]], opener.end()
                expected_closer = self._frames[role][1]
            else:
                separator = next(markers, None)
                if not separator or (opener[0], separator[0]) != self._other[:2]:
                    return
                role = self.unescape(rendered[opener.end() : separator.start()])
                start = separator.end()
                expected_closer = self._other[2]
            closer = next(markers, None)
            if not closer or closer[0] != expected_closer:
                return
            yield Turn(
                role, self.unescape(rendered[start : closer.start()])
            ), start, closer.start()
            position = closer.end()

    def round_trip(self, turns: Sequence[Turn]) -> tuple[str, int]:
        """Return rendered text that parses back into ``turns``, and the number of escaped turns."""
        rendered = [self.render(turn) for turn in turns]
        escaped_indices: set[int] = set()
        n_verified = 0
        while True:
            for parsed_turn, _, _ in self.parse("".join(rendered[n_verified:])):
                if parsed_turn != turns[n_verified]:
                    break
                n_verified += 1
            if n_verified == len(turns):
                return "".join(rendered), len(escaped_indices)
            if n_verified in escaped_indices:
                raise ValueError(
                    f"The template cannot hold a turn of {turns[n_verified].role!r}."
                )
            escaped_indices.add(n_verified)
            rendered[n_verified] = self.render(turns[n_verified], escaped=True)


def _markers_can_overlap(markers: Sequence[str]) -> bool:
    """Return whether any marker contains another or starts with a proper suffix of any marker."""
    return any(
        (a != b and a in b)
        or any(b.startswith(a[offset:]) for offset in range(1, len(a)))
        for a, b in product(markers, repeat=2)
    )


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[END]"),
    reserved=("<s>", "<unk>", "<|endoftext|>"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render ``turns_df`` (conv_id, turn, role, text) as ``text`` with ``loss_spans``.

    Spans are the code point offsets of messages from ``loss_roles``; ``n_escaped`` counts the turns
    that needed escaping. A conversation whose turn numbers are below ``turns_per_row`` produces one
    row with ``is_whole`` set. Longer conversations are split across tasks; to reassemble one,
    concatenate the text of its rows ordered by ``section`` (nulls last) and ``part``.

    A null text or role is treated as empty, and null ids form a single conversation. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are preserved.
    Empty input returns no rows.
    """
    sectioned_df = turns_df.select(
        col("conv_id").cast("bigint"),
        floor(col("turn") / turns_per_row).alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    # A leading sentinel row (null text) in section 0 marks conversations that have other sections.
    sentinels_df = (
        sectioned_df.where("NOT section <=> 0")
        .selectExpr("conv_id", "0L section")
        .distinct()
    )
    sort_keys = isnotnull("text"), asc_nulls_last("turn"), "role", "text"
    sorted_df = (
        sectioned_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", *sort_keys)
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(
            _rows(batches), itemgetter("conv_id", "section")
        ):
            turns = (Turn(row["role"], row["text"]) for row in rows)
            first = next(turns)
            has_sentinel = first.text is None
            parts = _batch_turns(
                turns if has_sentinel else chain([first], turns), turns_per_row
            )
            for part, (part_turns, next_turns) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                text, n_escaped = template.round_trip(part_turns)
                parsed = template.parse(text)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role in loss_roles
                ]
                is_whole = section == part == 0 and not has_sentinel and not next_turns
                yield conv_id, section, part, is_whole, text, spans, n_escaped

    return map_to_rows(sorted_df, render_partition, _FORMATTED_SCHEMA)


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute audit checksums for each formatted conversation using only its text and spans.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text in the spans.

    Rows with ``is_whole`` set are hashed map-side, so their text is not shuffled. Hashing is
    sequential, so any other conversation is streamed row by row through a single task.
    """

    def digest_whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _rows(batches):
            if row["is_whole"]:
                row |= {
                    "digest": _digest_conversation([row], template),
                    "text": None,
                    "loss_spans": None,
                }
            yield tuple(map(row.get, columns))

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, digest), rows in groupby(
            _rows(batches), itemgetter("conv_id", "digest")
        ):
            yield conv_id, *(
                digest.values() if digest else _digest_conversation(rows, template)
            )

    ddl = f"{_FORMATTED_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
    columns = StructType.fromDDL(ddl).names
    sorted_df = (
        map_to_rows(formatted_df, digest_whole_rows, ddl)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
    )
    return map_to_rows(sorted_df, finalize_digests, f"conv_id bigint, {_DIGEST_SCHEMA}")


def _digest_conversation(
    rows: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_escaped = 0
    for row in rows:
        for turn, _, _ in template.parse(row["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in row["loss_spans"]:
            loss_text = template.unescape(row["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(row["text"])
        n_escaped += row["n_escaped"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_escaped,
    )


def _batch_turns(turns: Iterator[Turn], batch_size: int) -> Iterator[list[Turn]]:
    while batch := list(islice(turns, batch_size)):
        yield batch


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        yield from batch.to_pylist()
