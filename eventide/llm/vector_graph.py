"""A robust-pruned neighbour graph over the vectors of one shard, and range search on it.

Vectors have length one. A node keeps neighbours in different directions: one
that lies closer to a kept neighbour than to the node itself is dropped, which
leaves few links but lets a greedy walk reach every region. Nodes are inserted in
growing batches; all searches of a batch advance together in numpy.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 24
# On squared distances. Copies of one vector with independent noise lie twice as far (squared) from
# each other as from it; above 2 they keep links among themselves and not only to it.
ALPHA = 2.5


class VectorGraph:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        mean = self.vectors.mean(0)
        self.medoid = int((self.vectors @ mean).argmax())
        self.links = np.full((len(vectors), DEGREE), -1, np.int32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> VectorGraph:
        """Insert all vectors, in an order that does not depend on theirs."""
        graph = cls(vectors)
        order = np.random.default_rng(7).permutation(len(vectors))
        order = order[order != graph.medoid]
        done, limit = 0, max(32, len(vectors) // 25)
        while done < len(order):
            batch = order[done:done + min(done + 1, limit)]
            graph._insert(batch)
            done += len(batch)
        return graph

    def _insert(self, batch: np.ndarray) -> None:
        found, _ = self.search(self.vectors[batch])
        backward: dict[int, list[int]] = {}
        for node, near in zip(batch.tolist(), found):
            kept = self._prune(node, near[(near >= 0) & (near != node)])
            self.links[node, :len(kept)] = kept
            for other in kept.tolist():
                backward.setdefault(other, []).append(node)
        for node, new in backward.items():
            own = self.links[node]
            every = np.union1d(own[own >= 0], np.array(new, np.int32))
            kept = every if len(every) <= DEGREE else self._prune(node, every)
            self.links[node] = -1
            self.links[node, :len(kept)] = kept

    def _prune(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """At most `DEGREE` candidates, nearest first, none hidden behind a nearer one."""
        # Squared distances, taken from the node so that tight groups keep their precision.
        apart = self.vectors[candidates].astype(np.float64) - self.vectors[node]
        own = np.einsum("cd,cd->c", apart, apart)
        order = np.argsort(own, kind="stable")
        candidates, own, apart = candidates[order], own[order], apart[order]
        between = own[:, None] + own - 2 * (apart @ apart.T)
        open_, kept = np.ones(len(candidates), bool), []
        for place in range(len(candidates)):
            if open_[place]:
                kept.append(place)
                if len(kept) == DEGREE:
                    break
                open_ &= ALPHA * between[place] > own
        return candidates[kept].astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy walks from the medoid: the `BEAM` nearest nodes met and their similarities.

        Places that a walk did not fill hold node -1.
        """
        count = len(queries)
        nodes = np.full((count, BEAM), -1, np.int32)
        similar = np.full((count, BEAM), -np.inf, np.float32)
        expanded = np.zeros((count, BEAM), bool)
        nodes[:, 0] = self.medoid
        similar[:, 0] = queries @ self.vectors[self.medoid]
        walking = np.arange(count)
        while len(walking):
            ready = np.where(expanded[walking] | (nodes[walking] < 0), -np.inf, similar[walking])
            best = ready.argmax(1)
            more = ready[np.arange(len(walking)), best] > -np.inf
            walking, best = walking[more], best[more]
            if not len(walking):
                break
            expanded[walking, best] = True
            near = self.links[nodes[walking, best]]
            known = (near[:, :, None] == nodes[walking][:, None, :]).any(2)
            value = np.einsum("bd,brd->br", queries[walking], self.vectors[near])
            value = np.where(known | (near < 0), -np.inf, value)
            every = np.concatenate([similar[walking], value], 1)
            top = np.argsort(-every, 1, kind="stable")[:, :BEAM]
            rows = np.arange(len(walking))[:, None]
            nodes[walking] = np.concatenate([nodes[walking], near], 1)[rows, top]
            similar[walking] = every[rows, top]
            expanded[walking] = np.concatenate(
                [expanded[walking], np.zeros(near.shape, bool)], 1)[rows, top]
            nodes[walking] = np.where(np.isinf(similar[walking]), -1, nodes[walking])
        return nodes, similar

    def within(self, starts: np.ndarray, queries: np.ndarray, least: float, slack: float
               ) -> list[np.ndarray]:
        """For each query, nodes at least ``least`` similar, spreading from its row of ``starts``.

        Links are followed both ways here, as a node that many share keeps few of its
        own. Nodes up to ``slack`` less similar are still expanded, so that a gap does
        not end the search.
        """
        heads, slots = np.nonzero(self.links >= 0)
        tails = self.links[heads, slots]
        heads, tails = np.concatenate([heads, tails]), np.concatenate([tails, heads])
        order = np.argsort(heads, kind="stable")
        tails = tails[order]
        bounds = np.searchsorted(heads[order], np.arange(len(self.vectors) + 1))
        out = []
        for start, query in zip(starts, queries):
            seen = np.zeros(len(self.vectors), bool)
            frontier = np.unique(start[start >= 0])
            seen[frontier] = True
            found = [frontier]
            while len(frontier):
                near = np.concatenate([tails[bounds[node]:bounds[node + 1]] for node in frontier])
                near = np.unique(near[~seen[near]])
                seen[near] = True
                frontier = near[self.vectors[near] @ query >= least - slack]
                found.append(frontier)
            out.append(np.concatenate(found))
        return out
