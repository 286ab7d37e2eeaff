"""Tests for grouping Arrow batches by size."""

import pyarrow as pa

from buyerlens.llm.batches import group_batches


def test_splits_at_size_limit_and_preserves_batch_order():
    batches = [pa.record_batch({"value": range(n_rows)}) for n_rows in (1, 2, 9, 1, 1)]
    assert list(group_batches(batches, limit=3 * 8)) == [
        batches[:2],
        batches[2:3],
        batches[3:],
    ]


def test_empty_input_yields_no_groups():
    assert list(group_batches([], limit=1)) == []
