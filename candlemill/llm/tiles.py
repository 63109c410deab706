"""Comparing the members of MinHash buckets inside tasks, one tile at a time.

A tile is a small bucket, or one or two blocks of a large one. Its rows arrive sorted by block.
Pairs exist only as short-lived arrays: a task gives out at most one row for each that it takes in.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    flatten_bytes,
    list_sums,
    chunk_by_weight,
    concat_ranges,
    find_run_bounds,
)
from candlemill.llm.minhash import ShingleSets, SimilarityConfig
from candlemill.llm.tasks import rebatch_by_group
from candlemill.llm.words import hash_spans

TILE_KEY = ("bucket", "low_block", "high_block")
LINKS_SCHEMA = "doc_id long, root_id long, n_links long"

_BANDS_PER_PRUNING_STEP = 6
_MAX_PAIRS_PER_CHUNK = 100_000
_MAX_SHINGLES_PER_CHUNK = 200_000


class TileJoin:
    """Bayesian pruning on signatures (Satuluri and Parthasarathy, 2012), and the exact check."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        edges = [*range(0, similarity.bands, _BANDS_PER_PRUNING_STEP), similarity.bands]
        self._looks = [
            (start, end, similarity.fewest_matches(end * similarity.band_size))
            for start, end in pairwise(edges)
        ]

    def prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that have a plausible partner in their tile."""
        for rows in rebatch_by_group(batches, TILE_KEY):
            is_needed = np.zeros(len(rows), bool)
            for left, right in self.plausible_pairs(rows):
                is_needed[left] = is_needed[right] = True
            yield rows.filter(is_needed)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows with their ``text``, each one's links in its tile and a member it leads to."""
        for rows in rebatch_by_group(batches, TILE_KEY):
            tiles = _find_group_bounds(rows, *TILE_KEY)
            for part in chunk_by_weight(
                list_sums(rows["size"].to_numpy(), tiles), _MAX_SHINGLES_PER_CHUNK
            ):
                yield self._links(rows[tiles[part.start] : tiles[part.stop]])

    def plausible_pairs(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The row numbers of the candidates that survive every look at a few more values.

        A pair belongs to its ``family`` if it has one in common, and else to the first band in
        which it agrees, so that only one tile has it.
        """
        similarity = self._similarity
        values, _ = flatten_bytes(rows["signature"])
        starts = np.arange(0, len(values), similarity.band_size)
        keys = hash_spans(values, starts, starts + similarity.band_size).reshape(
            len(rows), -1
        )
        values = values.reshape(len(rows), similarity.bands, -1)
        band = rows["bucket"].to_numpy() % similarity.bands
        size = rows["size"].to_numpy()
        family = rows["family"].to_numpy()
        is_of_family = rows["bucket"].to_numpy() < 0

        for left, right in _generate_candidate_pairs(rows):
            best = np.minimum(size[left], size[right]) / np.maximum(
                size[left], size[right]
            )
            stays = best >= similarity.threshold
            matches = np.zeros(len(left), int)
            stays &= is_of_family[left] | (family[left] != family[right])
            for start, end, fewest in self._looks:
                left = left[stays]
                right = right[stays]
                matches = matches[stays]
                matches += (values[left, start:end] == values[right, start:end]).sum(
                    axis=(1, 2)
                )
                agrees = keys[left, start:end] == keys[right, start:end]
                met_before = (agrees & (np.arange(start, end) < band[left, None])).any(
                    axis=1
                )
                stays = (matches >= fewest) & ~met_before
            yield left[stays], right[stays]

    def _links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(rows["text"], self._similarity.shingle_words)
        size = rows["size"].to_numpy()
        copies = rows["copies"].to_numpy()
        tiles = _find_group_bounds(rows, *TILE_KEY)
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for lefts, rights in self.plausible_pairs(rows):
            common = np.zeros(len(lefts), int)
            for start, end in pairwise(np.unique(np.searchsorted(lefts, tiles))):
                common[start:end] = sets.overlaps(lefts[start:end], rights[start:end])
            is_link = (
                common / (size[lefts] + size[rights] - common)
                >= self._similarity.threshold
            )
            left, right = lefts[is_link], rights[is_link]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = _merge_components(roots, left, right)
        ids = rows["doc_id"]
        found = {"doc_id": ids, "root_id": ids.take(roots), "n_links": n_links}
        return pa.record_batch(found).filter(n_links > 0)


def _find_group_bounds(rows: pa.RecordBatch, *keys: str) -> np.ndarray:
    return find_run_bounds(*(rows[key].to_numpy() for key in keys))


def _generate_candidate_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with the later rows of its tile; in a tile of two blocks, those of the other."""
    tiles = _find_group_bounds(rows, *TILE_KEY)
    blocks = _find_group_bounds(rows, *TILE_KEY, "block")
    numbers = np.arange(len(rows))
    is_single = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    first = np.where(is_single, numbers + 1, np.repeat(blocks[1:], np.diff(blocks)))
    counts = np.repeat(tiles[1:], np.diff(tiles)) - first
    for part in chunk_by_weight(counts, _MAX_PAIRS_PER_CHUNK):
        yield np.repeat(numbers[part], counts[part]), concat_ranges(
            first[part], counts[part]
        )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Each row's smallest connected row, once these pairs are connected too."""
    while (roots[left] != roots[right]).any():
        ends = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*ends), np.minimum(*ends))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
