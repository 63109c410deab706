"""Exponential moving averages over Arrow batches.

A window function can't reference its own previous result, so this is the only indicator step that
runs outside the JVM. Each average is a linear recurrence, so a prefix scan (Blelloch, 1990) can
compute it for all series in a batch at once. For the same reason, the blocks of a long series can
be computed independently and then combined using one carry value per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from tempfile import SpooledTemporaryFile
from typing import ClassVar

import numpy as np
import pyarrow as pa

from candlemill.execution import register_module_by_value
from candlemill.schemas import BLOCK, POSITION

register_module_by_value(__name__)

# Flags the first row of a block, or of a single-block series.
IS_BLOCK_START = "_opens_block"

_MAX_IN_MEMORY_BUFFER_BYTES = 2 << 20


@dataclass(frozen=True)
class ExponentialAverage:
    """An exponential moving average with smoothing factor ``alpha``.

    ``source`` is a column, or a pair of earlier averages whose difference is the input. The first
    input is at position ``start``. The first ``warmup`` inputs use a simple average.
    """

    name: str
    source: str | tuple[str, str]
    alpha: float
    warmup: int = 1
    start: int = 0

    @property
    def ready_at(self) -> int:
        """The first position at which the warm-up is complete."""
        return self.start + self.warmup - 1


@dataclass(frozen=True)
class Held:
    """An earlier average ``source``, forward-filled from the last row where ``when`` is true."""

    name: str
    source: str
    when: str
    ready_at: ClassVar[int] = 0

    @property
    def position(self) -> "Held":
        """A step that tracks the sampled row's position, used to propagate state across blocks."""
        return Held(f"_position_{self.name}", POSITION, self.when)


Step = ExponentialAverage | Held


def prior(name: str) -> str:
    """Return the column name that seeds a block's first row with the previous value of ``name``."""
    return f"_prior_{name}"


def smooth(
    batches: Iterable[pa.RecordBatch], steps: Sequence[Step], keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``keep`` columns and step outputs per row. Input must be sorted into blocks."""
    for table in _align_batches_to_blocks(batches):
        yield from _apply_steps(table, steps, keep).to_batches()


def block_ends(
    batches: Iterable[pa.RecordBatch], steps: Sequence[Step], keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`smooth`, but yield only the last row of each block."""
    for table in _align_batches_to_blocks(batches):
        is_block_end = np.append(table[IS_BLOCK_START].to_numpy()[1:], True)
        yield from _apply_steps(table, steps, keep).filter(is_block_end).to_batches()


def propagate_block_state(
    end_states: pa.Table, steps: Sequence[Step], block_size: int
) -> pa.Table:
    """Add the preceding blocks' contribution to one series' end states, each computed from zero."""
    end_states = end_states.sort_by(BLOCK)
    averages = {
        step.name: step for step in steps if isinstance(step, ExponentialAverage)
    }
    values = np.column_stack([end_states[name].to_numpy() for name in averages])
    block_decay = np.linalg.matrix_power(
        _build_decay_matrix([*averages.values()]), block_size
    )
    for block in range(1, len(values)):
        values[block] += block_decay @ values[block - 1]
    corrected = dict(zip(averages, values.T))

    for held in (step for step in steps if isinstance(step, Held)):
        elapsed_rows = (
            end_states[held.position.name].to_numpy()
            + 1
            - end_states[BLOCK].to_numpy() * block_size
        )
        decay = (1 - averages[held.source].alpha) ** np.maximum(elapsed_rows, 0)
        samples = end_states[held.name].to_numpy() + decay * np.append(
            0.0, corrected[held.source][:-1]
        )
        corrected[held.name] = samples[_last_marked_index(elapsed_rows > 0)]
    for name, column in corrected.items():
        end_states = end_states.set_column(
            end_states.column_names.index(name), name, pa.array(column)
        )
    return end_states


def _build_decay_matrix(averages: Sequence[ExponentialAverage]) -> np.ndarray:
    """Build the transition matrix that advances all averages by one row of zero inputs."""
    names = [average.name for average in averages]
    decay = np.diag([1 - average.alpha for average in averages])
    for row, average in enumerate(averages):
        if not isinstance(average.source, str):
            left, right = (decay[names.index(name)] for name in average.source)
            decay[row] += average.alpha * (left - right)
    return decay


def read_ahead(
    batches: Iterable[pa.RecordBatch], buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer ``buffer_bytes`` bytes of input batches before yielding any of them.

    Otherwise the socket to the JVM stays full in both directions, and a loopback TCP connection
    that drops a packet in that state can hang indefinitely. Beyond a few megabytes the buffer
    spills to a temporary file, so worker memory doesn't grow with partition size.
    """
    batches = iter(batches)
    for first_batch in batches:
        if first_batch.nbytes >= buffer_bytes:
            yield first_batch
            continue
        with SpooledTemporaryFile(_MAX_IN_MEMORY_BUFFER_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
                    if buffer.tell() >= buffer_bytes:
                        break
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)


def _align_batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that end on block boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        block_starts = np.flatnonzero(
            batch[IS_BLOCK_START].to_numpy(zero_copy_only=False)
        )
        if pending and len(block_starts):
            yield pa.Table.from_batches([*pending, batch.slice(0, block_starts[-1])])
            pending = [batch.slice(block_starts[-1])]
        elif batch.num_rows:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _apply_steps(
    table: pa.Table, steps: Sequence[Step], keep: Sequence[str]
) -> pa.Table:
    position = table[POSITION].to_numpy()
    is_block_start = table[IS_BLOCK_START].to_numpy()
    result, computed = table.select(keep), {}

    def get_column(name: str) -> np.ndarray | float:
        if name in computed:
            return computed[name]
        return (
            table[name].fill_null(0).to_numpy() if name in table.column_names else 0.0
        )

    def compute_average(step: ExponentialAverage) -> np.ndarray:
        is_pair = not isinstance(step.source, str)
        inputs = (
            np.subtract(*map(get_column, step.source))
            if is_pair
            else get_column(step.source)
        )
        input_count = np.maximum(position - step.start + 1, 1)
        decay = 1 - np.where(input_count <= step.warmup, 1 / input_count, step.alpha)
        return _scan(inputs, decay, is_block_start, get_column(prior(step.name)))

    def forward_fill(step: Held) -> np.ndarray:
        is_sampled = table[step.when].fill_null(False).to_numpy()
        values = np.where(
            is_sampled, get_column(step.source), get_column(prior(step.name))
        )
        return values[_last_marked_index(is_sampled | is_block_start)]

    for step in steps:
        computed[step.name] = (
            forward_fill(step) if isinstance(step, Held) else compute_average(step)
        )
        result = result.append_column(step.name, pa.array(computed[step.name]))
    return result


def _last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def _scan(
    inputs: np.ndarray,
    decay: np.ndarray,
    is_block_start: np.ndarray,
    initial_state: np.ndarray | float,
) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i-1] + (1 - decay[i]) * inputs[i]`` within each block.

    The scan runs on the residual ``y - inputs`` so that a constant series stays exactly constant.
    """
    residual = decay * (
        np.where(is_block_start, initial_state, np.roll(inputs, 1)) - inputs
    )
    weights = np.where(is_block_start, 0.0, decay)
    shift = 1
    while shift < len(residual) and weights.any():
        residual[shift:] += weights[shift:] * residual[:-shift]
        weights[shift:] = weights[shift:] * weights[:-shift]
        shift *= 2
    return inputs + residual
