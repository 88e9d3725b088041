"""Token-level chat templating for training conversations.

Each text is encoded separately and wrapped in two reserved ids above the vocabulary, so no token crosses a turn
boundary and no text can inject a marker. The rendered text also escapes control strings and is equivalent to the ids.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import batched, chain, groupby, pairwise, starmap
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from forecourt.llm.arrays import from_lists, sizes_to_offsets, chunk_by_size, to_lists
from forecourt.llm.tokenizing import Decoder, Encoder

_PART_SCHEMA = "conv_id bigint, block bigint, part int, is_whole boolean"
_PART_COLUMNS = ("conv_id", "block", "part", "is_whole")
FORMATTED_SCHEMA = (
    f"{_PART_SCHEMA}, text string, token_ids array<int>, loss_mask array<boolean>"
)
PARSED_SCHEMA = f"{_PART_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string, n_chars bigint"
DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_LAST_BLOCK = 2**63 - 1
_ROWS_PER_BATCH = 64
_MAX_PARTS_PER_BATCH = 4096
_MAX_CHARS_PER_BATCH = 2 << 20
_MAX_IDS_PER_BATCH = 1 << 20
_ROUND_TRIP_TEXT = " Two  Words\n\té\U0001f697 "
# Opening and closing markers for the standard roles.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit each role's text. Any other role is named between ``name_markers`` before its text."""

    role_markers: Mapping[str, tuple[str, str]] = field(
        default_factory=_ROLE_MARKERS.copy
    )
    name_markers: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    text_markers: tuple[str, str] = ("[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or "\\" in c for c in self.controls
        ):
            raise ValueError(
                "markers must differ from each other and have two characters or more, none a backslash"
            )

    @cached_property
    def controls(self) -> list[str]:
        """All markers, ordered by reserved token id."""
        return [
            *chain.from_iterable(self.role_markers.values()),
            *self.name_markers,
            *self.text_markers,
        ]

    def escape(self, text: str) -> str:
        """Double each backslash and insert a backslash after the first character of each control string."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *control_patterns]))


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    learn_to_stop: bool = True,
    block_turns: int = 256,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text``, ``token_ids`` and ``loss_mask``.

    The loss mask covers the trained role's text and, with ``learn_to_stop``, its closing markers. A conversation
    usually produces one row. Long ones are distributed across tasks as one ``block`` per ``block_turns`` turn numbers,
    and a block starts a new ``part`` after ``part_chars`` characters. Turns are never split, so concatenating rows in
    block and part order gives the full conversation. ``is_whole`` is true if part 0 of block 0 is its only row.

    Null texts and roles become empty strings. Rows with a null ``turn`` sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output. The tokenizer must be lossless.
    """
    vocabulary = _load_lossless_vocabulary(turns_df.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(FORMATTED_SCHEMA)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(template, vocabulary)
        for parts in _batch_parts(_parts(_batches_to_rows(batches), part_chars)):
            key_columns = dict(zip(_PART_COLUMNS, zip(*(part.key for part in parts))))
            yield pa.record_batch(
                key_columns | codec.assemble(parts, learn_to_stop),
                to_arrow_schema(schema),
            )

    normalized_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.expr(f"turn div {block_turns:d}"), F.lit(_LAST_BLOCK)).alias(
            "block"
        ),
        "turn",
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # A null-text sentinel row in block 0 flags conversations with other blocks, avoiding a join over all turns.
    sentinels_df = (
        normalized_df.where(F.col("block") != 0)
        .select("conv_id")
        .distinct()
        .withColumn("block", F.lit(0))
    )
    blocks_df = normalized_df.unionByName(
        sentinels_df, allowMissingColumns=True
    ).repartition("conv_id", "block")
    return blocks_df.sortWithinPartitions(*normalized_df.columns).mapInArrow(
        assemble, schema
    )


def parse_conversations(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each row's token ids and loss mask into ``turns``, unescaped ``loss_text`` and the rendered length."""
    vocabulary = _load_lossless_vocabulary(formatted_df.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(PARSED_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(template, vocabulary)
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["token_ids"].value_lengths().to_numpy(), _MAX_IDS_PER_BATCH
            ):
                parts = batch[row_slice]
                parsed = codec.parse(
                    *from_lists(parts["token_ids"]), from_lists(parts["loss_mask"])[0]
                )
                yield pa.record_batch(
                    {name: parts[name] for name in _PART_COLUMNS} | parsed,
                    to_arrow_schema(schema),
                )

    return formatted_df.select(*_PART_COLUMNS, "token_ids", "loss_mask").mapInArrow(
        parse, schema
    )


def digest_conversations(parsed_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text, to reconcile with the source.

    Single-row conversations are hashed map-side, so their text is not shuffled. Multi-row conversations must be
    hashed in order, so each streams through a single task without being fully loaded into memory.
    """
    schema = StructType.fromDDL(DIGEST_SCHEMA)

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        hashers = {"turns": sha256(), "loss": sha256()}
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        for part in parts:
            for name, hasher in hashers.items():
                hasher.update(part[name])
            for name in counts:
                counts[name] += part[name]
        digests = {
            name: part[name] if part["is_whole"] else hasher.digest()
            for name, hasher in hashers.items()
        }
        return {
            "conv_id": conv_id,
            **counts,
            **{f"{name}_sha256": value.hex() for name, value in digests.items()},
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            starmap(
                compute_digest,
                groupby(_batches_to_rows(batches), itemgetter("conv_id")),
            ),
            schema,
        )

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parts_df = parsed_df.select(
        *_PART_COLUMNS,
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.col("n_chars").alias("formatted_chars"),
        hash_if_whole(F.array_join(serialized_turns, "")).alias("turns"),
        hash_if_whole(F.col("loss_text")).alias("loss"),
    )
    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(digest_partition, schema)
    )


class _Vocabulary(NamedTuple):
    definition: Broadcast
    size: int


class _Part(NamedTuple):
    key: tuple[int | None, int, int, bool]
    turns: list[dict]
    n_chars: int


class _Codec:
    """Per-task template and tokenizer that encode and decode batches of parts as one flat array of token ids."""

    def __init__(self, template: ChatTemplate, vocabulary: _Vocabulary) -> None:
        self._template = template
        self._vocabulary = vocabulary
        self._reserved = {
            marker: token_id
            for token_id, marker in enumerate(template.controls, vocabulary.size)
        }

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._vocabulary.definition.value, special_as_text=True)

    @cached_property
    def _decoder(self) -> Decoder:
        return Decoder(self._vocabulary.definition.value)

    def assemble(self, parts: list[_Part], learn_to_stop: bool) -> dict:
        template = self._template
        segments = [list(self._segments(part.turns)) for part in parts]
        openings, contents, closings = zip(*chain.from_iterable(segments))
        content_ids, content_offsets = self._encoder.encode(
            pa.array(contents, pa.string())
        )
        marker_ids = [
            self._reserved[marker]
            for pair in zip(openings, closings)
            for marker in pair
        ]
        token_ids = np.insert(content_ids, content_offsets.repeat(2)[1:-1], marker_ids)
        offsets = sizes_to_offsets(np.diff(content_offsets) + 2)[
            sizes_to_offsets(np.array(list(map(len, segments))))
        ]

        is_opening, is_closing = (
            token_ids == self._reserved[marker]
            for marker in template.role_markers[template.trained_role]
        )
        is_trained_text = np.cumsum(is_opening) - is_opening > np.cumsum(is_closing)
        return {
            "text": [
                "".join(chain.from_iterable(part_segments))
                for part_segments in segments
            ],
            "token_ids": to_lists(token_ids, offsets),
            "loss_mask": to_lists(
                is_trained_text | (is_closing & learn_to_stop), offsets
            ),
        }

    def parse(
        self, token_ids: np.ndarray, offsets: np.ndarray, loss_mask: np.ndarray
    ) -> dict:
        rendered = self._render(token_ids, offsets)
        rendered_loss = self._render(
            token_ids[loss_mask], sizes_to_offsets(loss_mask)[offsets]
        )
        return {
            "turns": [list(self._turns(fragments)) for fragments in rendered],
            "loss_text": [
                self._template.unescape("".join(fragments))
                for fragments in rendered_loss
            ],
            "n_chars": [sum(map(len, fragments)) for fragments in rendered],
        }

    def _segments(self, turns: list[dict]) -> Iterator[tuple[str, str, str]]:
        """Yield (opening marker, escaped content, closing marker) for each text and custom role name."""
        template = self._template
        for turn in turns:
            if turn["role"] not in template.role_markers:
                yield template.name_markers[0], template.escape(
                    turn["role"]
                ), template.name_markers[1]
            opening, closing = template.role_markers.get(
                turn["role"], template.text_markers
            )
            yield opening, template.escape(turn["text"]), closing

    def _turns(self, fragments: list[str]) -> Iterator[dict]:
        template, custom_role = self._template, ""
        role_by_marker = {
            opening: role for role, (opening, _) in template.role_markers.items()
        }
        for opening, content in zip(
            fragments[1::4], map(template.unescape, fragments[2::4])
        ):
            if opening == template.name_markers[0]:
                custom_role = content
            else:
                yield {
                    "role": role_by_marker.get(opening, custom_role),
                    "text": content,
                }

    def _render(self, token_ids: np.ndarray, offsets: np.ndarray) -> list[list[str]]:
        """Decode each part into alternating texts and markers, starting with the text before the first marker."""
        is_marker = token_ids >= self._vocabulary.size
        marker_indices = np.flatnonzero(is_marker)
        markers = [
            self._template.controls[index]
            for index in (token_ids[marker_indices] - self._vocabulary.size).tolist()
        ]
        starts = np.sort(np.concatenate([offsets, marker_indices]))
        texts = iter(
            self._decoder.decode(
                token_ids[~is_marker], starts - np.searchsorted(marker_indices, starts)
            )
        )
        marker_ranges = pairwise(np.searchsorted(marker_indices, offsets).tolist())
        return [
            [next(texts), *chain.from_iterable(zip(markers[start:end], texts))]
            for start, end in marker_ranges
        ]


def _load_lossless_vocabulary(spark: SparkSession, path: str) -> _Vocabulary:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if (
        tokenizer.decode(
            tokenizer.encode(_ROUND_TRIP_TEXT, add_special_tokens=False).ids
        )
        != _ROUND_TRIP_TEXT
    ):
        raise ValueError(f"{path} does not give texts back as they were")
    return _Vocabulary(
        spark.sparkContext.broadcast(tokenizer_json), tokenizer.get_vocab_size()
    )


def _parts(rows: Iterable[dict], part_chars: int) -> Iterator[_Part]:
    for (conv_id, block), turns in groupby(rows, itemgetter("conv_id", "block")):
        part_turns = []
        n_chars = 0
        part_index = 0
        is_only_block = block == 0
        for turn in turns:
            if turn["text"] is None:
                is_only_block = False
                continue
            if n_chars >= part_chars:
                yield _Part((conv_id, block, part_index, False), part_turns, n_chars)
                part_turns = []
                n_chars = 0
                part_index = part_index + 1
            part_turns.append(turn)
            n_chars += len(turn["role"]) + len(turn["text"]) + 1
        if part_turns:
            yield _Part(
                (conv_id, block, part_index, is_only_block and part_index == 0),
                part_turns,
                n_chars,
            )


def _batch_parts(parts: Iterable[_Part]) -> Iterator[list[_Part]]:
    batch, n_chars = [], 0
    for part in parts:
        batch.append(part)
        n_chars += part.n_chars
        if n_chars >= _MAX_CHARS_PER_BATCH or len(batch) >= _MAX_PARTS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
