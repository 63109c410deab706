"""Read-ahead yields every batch while keeping memory usage bounded."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from candlemill.operators.smoothing import read_ahead

ONE_MIB_ARRAY = pa.array(np.arange(1 << 17))


def generate_tracked_batches(num_batches, memory_samples):
    for i in range(num_batches):
        memory_samples.append(pa.total_allocated_bytes())
        yield pa.record_batch([pc.add(ONE_MIB_ARRAY, i)], ["x"])


@pytest.mark.parametrize(("limit", "ahead"), [(0, 1), (5 << 20, 5), (1 << 30, 12)])
def test_prefetches_up_to_limit_and_yields_all_batches_in_order(limit, ahead):
    memory_samples = []
    batches = read_ahead(generate_tracked_batches(12, memory_samples), limit)
    first_batch = next(batches)
    assert len(memory_samples) == ahead
    assert [first_batch, *batches] == [*generate_tracked_batches(12, [])]
    assert not [*read_ahead([], limit)]


def test_prefetched_batches_are_not_kept_in_memory():
    memory_samples = []
    assert (
        sum(
            1 for _ in read_ahead(generate_tracked_batches(40, memory_samples), 1 << 30)
        )
        == 40
    )
    assert max(memory_samples) - memory_samples[0] < 8 << 20
