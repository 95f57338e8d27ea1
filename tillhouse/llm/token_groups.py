"""Build token groups (rows of the token-group matrix) and find similar sets within or across them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import lengths_to_offsets, positions_in_runs

# ``tokens`` is the sorted union of the members' tokens; ``columns`` holds each member's indices into it.
GROUP_SCHEMA = (
    "group_id bigint, weight bigint, tokens array<bigint>, members array<bigint>, "
    "sizes array<bigint>, copies array<bigint>, columns array<array<int>>"
)
COLUMN_BATCH_SIZE = 4096


def build_group(sets: pa.Table) -> pa.Table:
    """Build a group's stored row from its members, using the minimum member id as the group id."""
    member_tokens = [
        np.frombuffer(tokens, np.int64) for tokens in sets["tokens"].to_pylist()
    ]
    tokens, columns = np.unique(np.concatenate(member_tokens), return_inverse=True)
    arrays = {
        "tokens": tokens,
        "members": sets["member"].to_numpy(),
        "sizes": sets["size"].to_numpy(),
        "copies": sets["copies"].to_numpy(),
        "columns": pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, member_tokens)]), columns.astype(np.int32)
        ),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"group_id": [arrays["members"].min()], "weight": [len(columns)], **row}
    )


class TokenGroup:
    """A stored group as a sparse matrix: member ``rows[i]`` contains token ``columns[i]``."""

    def __init__(self, row: pa.StructScalar):
        self.tokens, self.members, self.sizes, self.copies = (
            row[name].values.to_numpy()
            for name in ("tokens", "members", "sizes", "copies")
        )
        self.lengths = row["columns"].values.value_lengths().to_numpy()
        self.columns = row["columns"].values.flatten().to_numpy()
        self.rows = np.repeat(np.arange(len(self.members)), self.lengths)

    def rarest_tokens(
        self, shared_columns: np.ndarray, group_counts: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probing-prefix tokens shared with other groups, and an indexing-prefix mask.

        ``shared_columns`` occur in ``group_counts`` groups; the rest occur only in this group.
        Prefix filtering sorts shingles by ascending frequency. If two sets match at threshold
        ``t``, at least ``t`` of the larger set remains at their first common shingle (probing
        prefix), as does at least ``2t / (1 + t)`` of the smaller (indexing prefix). Boilerplate
        therefore generates no candidates unless it makes up most of a text.
        """
        frequency = np.ones(len(self.tokens), np.int64)
        frequency[shared_columns] = group_counts
        columns = self.columns[
            np.lexsort((self.columns, frequency[self.columns], self.rows))
        ]
        remaining = self.lengths[self.rows] - positions_in_runs(self.lengths)
        required = threshold_pct * self.sizes[self.rows]
        probe_prefix = np.unique(
            columns[(100 * remaining >= required) & (frequency[columns] > 1)]
        )
        index_prefix = columns[(100 + threshold_pct) * remaining >= 2 * required]
        return self.tokens[probe_prefix], np.isin(probe_prefix, index_prefix)

    def qualifying(self, shared_mask: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the indices of members with enough tokens in the column mask to reach the threshold."""
        max_overlap = np.bincount(
            self.rows[shared_mask[self.columns]], minlength=len(self.members)
        )
        return np.flatnonzero(100 * max_overlap >= threshold_pct * self.sizes)

    def opened(self, member_indices: np.ndarray, shared_mask: np.ndarray) -> np.ndarray:
        """Return a dense boolean matrix of the given members by the tokens in ``shared_mask``."""
        selected = shared_mask[self.columns] & np.isin(self.rows, member_indices)
        matrix = np.zeros((len(member_indices), shared_mask.sum()), bool)
        rows = np.searchsorted(member_indices, self.rows[selected])
        matrix[rows, np.cumsum(shared_mask)[self.columns[selected]] - 1] = True
        return matrix


def compare_groups(
    query: TokenGroup, target: TokenGroup | None, threshold_pct: int
) -> np.ndarray:
    """Match members by Jaccard similarity across two groups, or within ``query`` if ``target`` is None.

    Returns an array of three rows: each matched member, the minimum member id in its connected
    component, and the number of documents it matches. All are local to this comparison.
    """
    if target is None:
        sides = [(query, np.bincount(query.columns) > 1)] * 2
    else:
        pairs = ((query, target), (target, query))
        sides = [(a, np.isin(a.tokens, b.tokens, assume_unique=True)) for a, b in pairs]
    (left, left_shared), (right, right_shared) = sides
    left_idx, right_idx = (
        group.qualifying(shared_mask, threshold_pct) for group, shared_mask in sides
    )
    if not len(left_idx) or not len(right_idx):
        return np.empty((3, 0), np.int64)

    overlap = _count_overlaps(
        left.opened(left_idx, left_shared), right.opened(right_idx, right_shared)
    )
    is_match = 100 * overlap >= threshold_pct * (
        left.sizes[left_idx, None] + right.sizes[right_idx] - overlap
    )
    is_self = left.members[left_idx, None] == right.members[right_idx]
    left_roots, right_roots = _propagate_min_ids(
        is_match | is_self, left.members[left_idx], right.members[right_idx]
    )
    is_match &= ~is_self
    result = np.stack(
        [left.members[left_idx], left_roots, is_match @ right.copies[right_idx]]
    )
    if target is not None:
        right_result = np.stack(
            [right.members[right_idx], right_roots, left.copies[left_idx] @ is_match]
        )
        result = np.hstack([result, right_result])
    return result[:, result[2] > 0]


def _count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count shared tokens per pair of rows, in column batches small enough to be exact in float32."""
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, left.shape[1], COLUMN_BATCH_SIZE):
        a, b = (side[:, start : start + COLUMN_BATCH_SIZE] for side in (left, right))
        overlap += (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    return overlap


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Propagate the minimum id along the edges of a bipartite graph until convergence."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
