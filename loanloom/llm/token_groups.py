"""Groups of similar shingle sets, stored as the union of their tokens and one bitmap per member."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from loanloom.llm.arrays import find_sorted_indices, run_offsets, count_unique
from loanloom.llm.components import find_component_roots
from loanloom.llm.shingles import SimilarityParams

# Number of bit matrix columns to multiply at a time.
COLUMNS_PER_BLOCK = 2**13

PACKED_GROUP_SCHEMA = "tokens binary, bits binary, sizes array<long>"
PROBES_SCHEMA = (
    "token array<long>, size array<long>, reach array<long>, leads array<boolean>"
)


@dataclass(frozen=True)
class TokenGroup:
    """Token membership matrix: ``holds[i, j]`` is true if member ``i`` contains token ``union[j]``.

    ``union`` is sorted. Tokens that cannot contribute to a match may be pruned, so ``sizes`` stores
    each member's original set size.
    """

    union: np.ndarray
    holds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, token_sets: Sequence[np.ndarray], least_holders: int = 1) -> TokenGroup:
        """Build a group from sorted sets, keeping tokens found in at least ``least_holders`` of them."""
        tokens, frequencies = count_unique(np.concatenate(token_sets))
        union = tokens[frequencies >= least_holders]
        membership = np.zeros((len(token_sets), len(union) + 1), bool)
        for row, token_set in zip(membership, token_sets):
            row[find_sorted_indices(union, token_set)] = True
        return cls(
            union,
            membership[:, :-1],
            np.array([len(token_set) for token_set in token_sets]),
        )

    @classmethod
    def unpack(cls, row: Mapping) -> TokenGroup:
        """Deserialize a group from a ``row`` produced by ``packed``."""
        union = np.frombuffer(row["tokens"], np.int64)
        sizes = np.array(row["sizes"])
        bits = np.frombuffer(row["bits"], np.uint8).reshape(len(sizes), -1)
        return cls(
            union, np.unpackbits(bits, axis=1, count=len(union)).view(bool), sizes
        )

    def packed(self) -> dict:
        """Serialize the group to a row matching ``PACKED_GROUP_SCHEMA``."""
        bits = np.packbits(self.holds, axis=1)
        return {
            "tokens": self.union.tobytes(),
            "bits": bits.tobytes(),
            "sizes": self.sizes,
        }

    def narrowed(self, token_mask: np.ndarray) -> TokenGroup:
        """Return a group containing only the tokens selected by ``token_mask``."""
        return TokenGroup(self.union[token_mask], self.holds[:, token_mask], self.sizes)

    def links_to(self, other: TokenGroup, similarity: SimilarityParams) -> np.ndarray:
        """Return a boolean match matrix between this group's members (the queries) and ``other``'s.

        A query's overlap with the union of ``other`` is an upper bound on its overlap with any one
        member. Exact overlaps are only computed for queries whose bound meets the threshold.
        """
        indices = find_sorted_indices(other.union, self.union)
        queries = self.holds[:, indices >= 0]
        upper_bounds = np.count_nonzero(queries, axis=1)
        is_candidate = similarity.links(
            upper_bounds, self.sizes, np.maximum(upper_bounds, other.sizes.min())
        )
        matches = np.zeros((len(self.sizes), len(other.sizes)), bool)
        if is_candidate.any():
            overlaps = count_overlaps(
                queries[is_candidate], other.holds[:, indices[indices >= 0]]
            )
            matches[is_candidate] = similarity.links(
                overlaps, self.sizes[is_candidate, None], other.sizes
            )
        return matches

    def probes(
        self, frequencies: np.ndarray, similarity: SimilarityParams
    ) -> dict[str, np.ndarray]:
        """Return the prefix-filter tokens used to find candidates in other groups (``PROBES_SCHEMA``).

        ``frequencies`` is the number of groups containing each token. With tokens sorted by
        frequency, the overlap of two sets is at most the length of either suffix starting at their
        first common token. This bounds a token's ``reach``: the size of the largest matching set for
        which it could be the first common token.

        Each token gets the minimum ``size`` and maximum ``reach`` over the members whose prefix
        contains it. ``leads`` is true if its reach for some member is at least that member's size,
        which must hold for the smaller set of a matching pair.
        """
        order = np.argsort(frequencies, kind="stable")
        min_size = np.full(len(order), np.iinfo(np.int64).max)
        max_reach = np.zeros(len(order), np.int64)
        leads = np.zeros(len(order), bool)
        for row, member_size in zip(self.holds, self.sizes):
            token_indices = order[row[order]]
            min_overlap = -(-member_size * similarity.percent // 100)
            suffix_lengths = np.arange(len(token_indices), min_overlap - 1, -1)
            prefix = token_indices[: len(suffix_lengths)]
            max_match_sizes = (
                suffix_lengths * (100 + similarity.percent) // similarity.percent
                - member_size
            )
            min_size[prefix] = np.minimum(min_size[prefix], member_size)
            max_reach[prefix] = np.maximum(max_reach[prefix], max_match_sizes)
            leads[prefix] |= max_match_sizes >= member_size
        columns = {
            "token": self.union,
            "size": min_size,
            "reach": max_reach,
            "leads": leads,
        }
        return {name: column[max_reach > 0] for name, column in columns.items()}


def count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes between the rows of two bit matrices."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], COLUMNS_PER_BLOCK):
        a, b = (
            matrix[:, start : start + COLUMNS_PER_BLOCK].astype(np.float32)
            for matrix in (left, right)
        )
        overlaps += (a @ b.T).astype(np.int64)
    return overlaps


def split_into_components(
    token_sets: Sequence[np.ndarray], similarity: SimilarityParams
) -> Iterator[tuple]:
    """Yield the set indices and adjacency matrix of each connected component of the similarity graph."""
    if len(token_sets) == 1:
        yield [0], np.ones((1, 1), bool)
        return
    block = TokenGroup.of(token_sets, least_holders=2)
    adjacency = similarity.links(
        count_overlaps(block.holds, block.holds), block.sizes[:, None], block.sizes
    )
    adjacency |= np.eye(len(token_sets), dtype=bool)
    roots = find_component_roots(*np.nonzero(adjacency), len(token_sets))
    order = np.argsort(roots, kind="stable")
    for component in np.split(order, run_offsets(roots[order])[1:-1]):
        yield component, adjacency[np.ix_(component, component)]
