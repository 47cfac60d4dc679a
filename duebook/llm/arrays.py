"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

import numpy as np

# SplitMix64 constants: the increment and the two finaliser multipliers.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32_MASK = 0xFFFFFFFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integer rows, with the first column as the primary sort key.

    If a row and its index fit in one 64-bit word, the rows are bit-packed and sorted directly, which is
    several times faster than an indirect sort.
    """
    num_rows = len(columns[0])
    bit_widths = [int(column.max(initial=0)).bit_length() for column in columns]
    shift = num_rows.bit_length()
    if shift + sum(bit_widths) > 63:
        return np.lexsort(columns[::-1])
    packed = np.arange(num_rows)
    for column, width in zip(columns[::-1], bit_widths[::-1]):
        packed |= column.astype(np.int64, copy=False) << shift
        shift += width
    packed.sort()
    return packed & ((1 << num_rows.bit_length()) - 1)


def find_in_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_values``, and their positions in it."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = sorted_values.searchsorted(values)
    (found,) = (sorted_values.take(positions, mode="clip") == values).nonzero()
    return found, positions[found]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = argsort_rows(starts)
    starts = starts[order].astype(np.int64)
    ends = np.maximum.accumulate(ends[order]).astype(np.int64)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    is_span = np.zeros(len(edges) - 1, bool)
    is_span[1::2] = True
    return np.repeat(is_span, np.diff(edges))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent rolling hash for each given window of ``hashes``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), GOLDEN_RATIO_64, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        len(hashes), pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
    ).cumprod()
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read eight bytes as a uint64 at every offset from 0 to ``len(data)`` inclusive, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))
