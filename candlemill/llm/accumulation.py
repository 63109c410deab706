"""Chi-square divergences between sparse distributions, accumulated row-wise (Gustavson, 1978).

Smoothing assigns every term missing from a source the same probability, the source's baseline. A
pair's sum over the vocabulary is initialised as if both lacked every term, then corrected for terms
present in either source, and again for those in both. Only the last step joins postings: a source's
terms are looked up in the peers' inverted index and scatter-added into one accumulator per peer.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    list_sums,
    chunk_by_weight,
    concat_ranges,
    find_run_bounds,
)

PARTIAL_SUMS_SCHEMA = (
    "lang string, source string, item array<string>, value array<long>"
)

_MAX_VALUES_PER_CHUNK = 1 << 20


class _Rows(NamedTuple):
    """A sparse matrix in CSR format: row ``i`` holds entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, num_rows: int, row_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> "_Rows":
        order = np.argsort(row_ids, kind="stable")
        return cls(
            counts_to_bounds(np.bincount(row_ids, minlength=num_rows)),
            keys[order],
            values[order],
        )

    def row(self, row_id: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(*self.bounds[row_id : row_id + 2])
        return self.keys[entries], self.values[entries]


class _PostingsBlock:
    """One block of sources, with their postings indexed by source and by term."""

    def __init__(
        self, members: pa.Table, postings: pa.Table, terms: pa.DictionaryArray
    ):
        self.names = members["source"].combine_chunks()
        self.baselines = members["baseline"].to_numpy()
        source_ids = (
            pc.index_in(postings["source"], self.names).fill_null(-1).to_numpy()
        )
        in_block = source_ids >= 0
        source_ids = source_ids[in_block]
        term_ids = terms.indices.to_numpy()[in_block]
        probs = postings["p"].to_numpy()[in_block]
        self.by_source = _Rows.of(len(members), source_ids, term_ids, probs)
        self.by_term = _Rows.of(len(terms.dictionary), term_ids, source_ids, probs)
        # Most of a source's terms are rare, so it has few distinct probabilities.
        order = np.lexsort((probs, source_ids))
        run_bounds = find_run_bounds(source_ids[order], probs[order])
        first_idx = order[run_bounds[:-1]]
        self.histograms = _Rows.of(
            len(members), source_ids[first_idx], probs[first_idx], np.diff(run_bounds)
        )


def compare_blocks(members: pa.Table, postings: pa.Table) -> pa.Table:
    """Compute a shard's partial divergences within one block, or between two in both directions.

    ``members`` has ``lang``, ``source``, ``block``, ``baseline`` and ``n_absent``, the initial
    count of absent terms. ``postings`` has ``source``, ``term`` and the probability ``p``.
    """
    terms = postings["term"].combine_chunks().dictionary_encode()
    by_block = (
        members.filter(pc.field("block") == block)
        for block in pc.unique(members["block"])
    )
    blocks = [_PostingsBlock(sources, postings, terms) for sources in by_block]
    tables = []
    for block, peers in zip(blocks, reversed(blocks), strict=True):
        sums = list(_accumulate_pair_sums(block, peers, members["n_absent"][0].as_py()))
        bounds = np.arange(len(sums) + 1) * len(peers.names)
        columns = {
            "lang": pa.repeat(members["lang"][0], len(sums)),
            "source": block.names,
            "item": to_list_array(pa.concat_arrays([peers.names] * len(sums)), bounds),
            "value": to_list_array(np.concatenate(sums), bounds),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _accumulate_pair_sums(
    block: _PostingsBlock, peers: _PostingsBlock, n_absent: int
) -> Iterator[np.ndarray]:
    """Yield the partial sums against all ``peers`` for each source in ``block``."""
    index = peers.by_term
    peer_histograms = peers.histograms
    for source_id, baseline in enumerate(block.baselines):
        both_absent = _chi_square(baseline, peers.baselines)
        peer_only = peer_histograms.values * _chi_square(baseline, peer_histograms.keys)
        term_ids, probs = block.by_source.row(source_id)
        n_both_absent = n_absent - len(term_ids) - np.diff(peers.by_source.bounds)
        sums = n_both_absent * both_absent + list_sums(
            peer_only, peer_histograms.bounds
        )

        distinct_probs, counts = block.histograms.row(source_id)
        for chunk in chunk_by_weight(
            np.full(len(distinct_probs), len(sums)), _MAX_VALUES_PER_CHUNK
        ):
            sums += counts[chunk] @ _chi_square(
                distinct_probs[chunk, None], peers.baselines
            )

        lengths = index.bounds[term_ids + 1] - index.bounds[term_ids]
        for chunk in chunk_by_weight(lengths, _MAX_VALUES_PER_CHUNK):
            matches = concat_ranges(index.bounds[term_ids[chunk]], lengths[chunk])
            peer_ids = index.keys[matches]
            q = index.values[matches]
            p = probs[chunk].repeat(lengths[chunk])
            already_counted = _chi_square(p, peers.baselines[peer_ids]) + _chi_square(
                baseline, q
            )
            np.add.at(
                sums,
                peer_ids,
                _chi_square(p, q) - already_counted + both_absent[peer_ids],
            )
        yield sums


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
