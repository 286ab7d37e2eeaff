"""Exact substring deduplication using a distributed suffix sort.

A full suffix array would be many times the size of the corpus. Only suffixes that share their first
``min_bytes`` with another suffix matter, and those also share an anchor (see ``anchors``), so:

1. Hash-partition documents into shards of bounded size and count the anchors in each shard.
2. Emit the pieces of text around anchors that occur more than once.
3. Sort the suffixes for each anchor (see ``suffix_sort``). Equal adjacent suffixes are duplicates.
4. Shuffle the duplicate spans back to their shards and remove them.

Hashes only partition the pieces. Bytes are removed only after comparison with the earlier bytes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from buyerlens.llm.anchors import (
    Pieces,
    split_into_pieces,
    concat_pieces,
    explode_windows,
)
from buyerlens.llm.batches import (
    binary_array,
    bounded_slices,
    byte_view,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_spans,
    run_offsets,
    text_or_empty,
)
from buyerlens.llm.ranges import get_shuffle_partitions
from buyerlens.llm.suffix_sort import mark_duplicate_suffixes

_COUNTS_SCHEMA = "shard int, key long, n_pieces long"
_PIECES_SCHEMA = "key long, doc_id long, tie long, shard int, start int, end int, lead int, data binary"
_SPANS_SCHEMA = "shard int, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Per-row overhead, excluding the text, used when sizing shards.
_ROW_BYTES = 64


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 8 << 20, crowd: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by document ID, then by start offset. Substrings are compared on the
    input's UTF-8 bytes, may overlap, and never cross documents. Returns one row per input row with
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes, which are
    binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and long text is not truncated. Among duplicate rows, one counts
    as the first occurrence. Null IDs sort last, and ties on ID are broken by content. Other columns
    are ignored, and empty input returns an empty DataFrame.

    ``shard_bytes`` and ``crowd`` limit task memory without affecting the result. An anchor with more
    than ``crowd`` pieces is a hot key: its windows are partitioned individually by their full content.
    """
    if min_bytes < 2:
        raise ValueError(f"a passage has at least 2 bytes, not {min_bytes}")
    shards = _assign_shards(docs, shard_bytes).groupBy("shard")

    counts = shards.applyInArrow(
        lambda rows: _Shard(rows, min_bytes).anchor_counts(), _COUNTS_SCHEMA
    )
    repeated_anchors = (
        counts.withColumn("n_pieces", F.sum("n_pieces").over(Window.partitionBy("key")))
        .where(col("n_pieces") > 1)
        .select("shard", "key", (col("n_pieces") > crowd).alias("crowded"))
    )
    pieces = shards.cogroup(repeated_anchors.groupBy("shard")).applyInArrow(
        lambda rows, anchors: _Shard(rows, min_bytes).pieces_around(anchors),
        _PIECES_SCHEMA,
    )
    duplicate_spans = (
        pieces.repartition("key")
        .sortWithinPartitions("key", asc_nulls_last("doc_id"), "tie", "start")
        .mapInArrow(lambda batches: _find_repeats(batches, min_bytes), _SPANS_SCHEMA)
    )
    return shards.cogroup(duplicate_spans.groupBy("shard")).applyInArrow(
        lambda rows, spans: _Shard(rows, min_bytes).without(spans), _RESULT_SCHEMA
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"),
        when(isnull("doc_id"), xxhash64("text")).alias("tie"),
        text_or_empty().cast("binary").alias("data"),
    )
    total_bytes = (
        texts.agg(F.sum(octet_length("data") + _ROW_BYTES)).collect()[0][0] or 0
    )
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    return texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "tie"), n_shards).cast("int")
    )


class _Shard:
    """A shard's documents, concatenated in an order that is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self._rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "tie", "data")]
        )
        self._data, self._offsets = byte_view(self._rows["data"])
        self._window = window

    def anchor_counts(self) -> pa.Table:
        pieces = split_into_pieces(self._data, self._offsets, self._window)
        keys, counts = np.unique(pieces.key, return_counts=True)
        shard_ids = pa.repeat(self._rows["shard"][0], len(keys))
        return pa.table({"shard": shard_ids, "key": keys, "n_pieces": counts})

    def pieces_around(self, anchors: pa.Table) -> pa.Table:
        """Return the pieces for ``anchors``, emitting shard-local duplicates as spans with null data."""
        keys = anchors["key"].to_numpy()
        is_hot_key = anchors["crowded"].to_numpy()
        pieces = split_into_pieces(self._data, self._offsets, self._window)
        pieces, duplicate_pieces = self._first_and_later(
            pieces.take(_is_in(pieces.key, keys))
        )

        has_hot_key = _is_in(pieces.key, keys[is_hot_key])
        hot_chunks = _slice_pieces(pieces.take(has_hot_key))
        windows = concat_pieces(
            [explode_windows(self._data, chunk, self._window) for chunk in hot_chunks]
        )
        windows, duplicate_windows = self._first_and_later(windows)

        candidate_chunks = _slice_pieces(
            concat_pieces([pieces.take(~has_hot_key), windows])
        )
        tables = [
            self._table(chunk, binary_array(*self._bytes_of(chunk)))
            for chunk in candidate_chunks
        ]
        duplicates = concat_pieces([duplicate_pieces, duplicate_windows])
        _, starts, ends = self._runs(
            duplicates.start, duplicates.start + duplicates.length
        )
        spans = Pieces(starts, starts, ends - starts, np.zeros_like(starts))
        return pa.concat_tables(
            [*tables, self._table(spans, pa.nulls(len(starts), pa.binary()))]
        )

    def without(self, spans: pa.Table) -> pa.Table:
        row_indices, starts, ends = self._runs(
            spans["start"].to_numpy(), spans["end"].to_numpy()
        )
        boundaries = np.r_[0, np.c_[starts, ends].ravel(), len(self._data)]
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(self._offsets)))
        kept_offsets = self._offsets - lengths_to_offsets(ends - starts)[span_offsets]
        relative_bounds = [
            starts - self._offsets[row_indices],
            ends - self._offsets[row_indices],
        ]
        removed_spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_bytes": np.diff(self._offsets),
                "removed": list_array(removed_spans, span_offsets),
                "kept": binary_array(self._data[keep_mask], kept_offsets),
            }
        )

    def _first_and_later(self, pieces: Pieces) -> tuple[Pieces, Pieces]:
        """Split pieces into first occurrences and duplicates to reduce shuffling of frequent passages."""
        originals, duplicates = [], []
        for chunk in _slice_pieces(pieces.take(np.lexsort((pieces.start, pieces.key)))):
            is_duplicate = _find_duplicate_pieces(
                *self._bytes_of(chunk), chunk.key, chunk.lead
            )
            originals.append(chunk.take(~is_duplicate))
            duplicates.append(chunk.take(is_duplicate))
        return concat_pieces(originals), concat_pieces(duplicates)

    def _runs(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge overlapping or adjacent spans per document and return row indices, starts and ends."""
        order = np.argsort(starts)
        starts = starts[order].astype(np.int64)
        ends = ends[order].astype(np.int64)
        return _merge_spans(self._row_at(starts), starts, ends)

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _bytes_of(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        return self._data[
            expand_spans(pieces.start, pieces.length)
        ], lengths_to_offsets(pieces.length)

    def _table(self, pieces: Pieces, data: pa.Array) -> pa.Table:
        source_rows = self._rows.select(["doc_id", "tie", "shard"]).take(
            self._row_at(pieces.start)
        )
        positions = np.int32([pieces.start, pieces.start + pieces.length, pieces.lead])
        column_names = [
            "key",
            *source_rows.column_names,
            "start",
            "end",
            "lead",
            "data",
        ]
        return pa.table(
            [pieces.key, *source_rows.columns, *positions, data], column_names
        )


def _find_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from pieces sorted by key, then by corpus order.

    Only the distinct pieces of the last key are carried over to the next batch.
    """
    carryover = []
    for batch in batches:
        yield _select_spans(batch.filter(batch["data"].is_null()))
        pieces = pa.concat_batches([*carryover, batch.filter(batch["data"].is_valid())])
        if not pieces.num_rows:
            continue
        keys = pieces["key"].to_numpy()
        is_duplicate = _find_duplicate_pieces(
            *byte_view(pieces["data"]), keys, pieces["lead"].to_numpy()
        )
        yield _select_spans(pieces.filter(is_duplicate))
        yield _find_duplicate_windows(
            pieces.filter(~is_duplicate & (keys != keys[-1])), window
        )
        carryover = [pieces.filter(~is_duplicate & (keys == keys[-1]))]
    for pieces in carryover:
        yield _find_duplicate_windows(pieces, window)


def _find_duplicate_pieces(
    data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, anchor_offsets: np.ndarray
) -> np.ndarray:
    """Flag whole-piece duplicates by sorting only each piece's first suffix, up to the piece's end."""
    lengths = np.diff(offsets)
    radix = lengths.max() + 1
    buckets = (
        offsets_to_parent_indices(run_offsets(keys)) * radix + anchor_offsets
    ) * radix + lengths
    return mark_duplicate_suffixes(data, offsets[:-1], lengths, buckets)


def _find_duplicate_windows(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return duplicate spans by sorting suffixes bucketed by anchor and distance to the anchor."""
    data, offsets = byte_view(pieces["data"])
    group_offsets = run_offsets(pieces["key"].to_numpy())
    group_ids = offsets_to_parent_indices(group_offsets)
    counts = (np.diff(offsets) - window + 1) * (np.diff(group_offsets)[group_ids] > 1)
    starts = expand_spans(offsets[:-1], counts)
    piece_ids = offsets_to_parent_indices(lengths_to_offsets(counts))
    anchor_distances = (offsets[:-1] + pieces["lead"].to_numpy())[piece_ids] - starts
    buckets = group_ids[piece_ids] * window + anchor_distances
    is_duplicate = mark_duplicate_suffixes(
        data, starts, np.full_like(starts, window), buckets
    )

    piece_ids, starts, ends = _merge_spans(
        piece_ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )
    shard_shifts = (pieces["start"].to_numpy() - offsets[:-1])[piece_ids]
    positions = np.int32([starts + shard_shifts, ends + shard_shifts])
    return pa.record_batch(
        [pieces["shard"].take(piece_ids), *positions], ["shard", "start", "end"]
    )


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. Spans must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return (
        group_ids[is_run_start],
        starts[is_run_start],
        max_ends[np.roll(is_run_start, -1)],
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _slice_pieces(pieces: Pieces) -> Iterator[Pieces]:
    return (
        pieces.take(chunk)
        for chunk in bounded_slices(lengths_to_offsets(pieces.length))
    )


def _select_spans(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pieces.select(["shard", "start", "end"])
