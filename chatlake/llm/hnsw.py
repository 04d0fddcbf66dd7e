"""Hierarchical navigable small-world graphs in flat neighbour arrays.

Each vector is on level 0, and a shrinking random part of them on each further level. On every
level a vector is linked to a diverse choice of near vectors. A search walks greedily from the
top level down and keeps a beam of the nearest vectors seen on level 0. Vectors are inserted, and
queries answered, many at a time, so that each step is a few numpy operations.
"""

from __future__ import annotations

import numpy as np

_BATCH = 256


class HnswGraph:
    """``vectors`` is a float32 matrix; ``levels[l]`` is an int32 array with one row of neighbours per
    vector on level ``l`` and -1 for none. Vectors are numbered so that the highest levels come first."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels
        self._norms = np.einsum("ij,ij->i", vectors, vectors)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, beam: int = 64) -> HnswGraph:
        """Insert the rows of ``vectors`` in order; their order must be random.

        ``links`` neighbours are chosen on insertion, twice as many kept per vector; ``beam`` is the
        number of candidates looked at. One vector in ``links`` reaches the next level.
        """
        sizes = [len(vectors)]
        while sizes[-1] > 4 * links:
            sizes.append(-(-sizes[-1] // links))
        graph = cls(vectors, [np.full((n, 2 * links), -1, np.int32) for n in sizes])
        for level in reversed(range(len(sizes))):
            done = 0
            while done < sizes[level]:
                # at first few at a time, so that each batch meets a graph of at least its own size
                batch = np.arange(done, min(sizes[level], done + min(_BATCH, max(8, done))))
                graph._insert(level, batch, links, beam)
                done = batch[-1] + 1
        return graph

    def _distances(self, points: np.ndarray, norms: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances of each row of ``points`` to its own row of vector ids."""
        dots = np.matmul(self.vectors[ids], points[:, :, None])[:, :, 0]
        return np.maximum(self._norms[ids] + norms[:, None] - 2 * dots, 0)

    def _beam(self, level: int, points: np.ndarray, entry: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest ids (-1 for none) and distances found on a level from one entry per point."""
        n, table = len(points), self.levels[level]
        norms = np.einsum("ij,ij->i", points, points)
        ids = np.full((n, beam), -1, np.int64)
        dist = np.full((n, beam), np.inf, np.float32)
        ids[:, 0], dist[:, 0] = entry, self._distances(points, norms, entry[:, None])[:, 0]
        fresh = ids >= 0
        seen = np.zeros((n, size), bool)
        seen[np.arange(n), entry] = True
        active = np.arange(n)
        while len(active):
            waiting = np.where(fresh[active], dist[active], np.inf)
            best = waiting.argmin(1)
            more = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[more], best[more]
            if not len(active):
                break
            fresh[active, best] = False
            near = table[ids[active, best]].astype(np.int64)
            new = (near >= 0) & ~seen[active[:, None], near]
            row, col = np.nonzero(new)
            seen[active[row], near[row, col]] = True
            d = np.where(new, self._distances(points[active], norms[active], near), np.inf).astype(np.float32)
            all_d = np.concatenate([dist[active], d], 1)
            all_ids = np.concatenate([ids[active], np.where(new, near, -1)], 1)
            all_fresh = np.concatenate([fresh[active], new], 1)
            keep = np.argpartition(all_d, beam - 1, axis=1)[:, :beam]
            dist[active] = np.take_along_axis(all_d, keep, 1)
            ids[active] = np.take_along_axis(all_ids, keep, 1)
            fresh[active] = np.take_along_axis(all_fresh, keep, 1)
        order = np.argsort(dist, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(dist, order, 1)

    def _descend(self, points: np.ndarray, to_level: int) -> np.ndarray:
        """A near vector for each point to start from on ``to_level``."""
        entry = np.zeros(len(points), np.int64)
        for level in range(len(self.levels) - 1, to_level, -1):
            entry = self._beam(level, points, entry, 4, len(self.levels[level]))[0][:, 0]
        return entry

    def _diverse(self, ids: np.ndarray, dist: np.ndarray, count: int) -> np.ndarray:
        """From candidates sorted by distance, the ``count`` best that are nearer to the point than to each
        other; free places go to the nearest of the rest."""
        v = self.vectors[ids]
        norms = self._norms[ids]
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(v, v.transpose(0, 2, 1))
        valid = np.isfinite(dist)
        chosen = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            hidden = ((between[:, c] < dist[:, c, None]) & chosen).any(1)
            chosen[:, c] = valid[:, c] & ~hidden & (chosen.sum(1) < count)
        order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :count]
        return np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(ids, order, 1), -1)

    def _insert(self, level: int, batch: np.ndarray, links: int, beam: int) -> None:
        table, points = self.levels[level], self.vectors[batch]
        norms = self._norms[batch]
        # the batch's own members are candidates for each other, compared directly
        own = np.maximum(norms[:, None] + norms[None, :] - 2 * points @ points.T, 0)
        np.fill_diagonal(own, np.inf)
        ids, dist = np.tile(batch, (len(batch), 1)), own
        if batch[0]:
            # vectors of higher levels come first; until all of them are in, the start may still be missing
            entry = self._descend(points, level)
            found, d = self._beam(level, points, np.where(entry < batch[0], entry, 0), beam, batch[0])
            ids, dist = np.concatenate([found, ids], 1), np.concatenate([d, own], 1)
        near = np.argsort(dist, axis=1, kind="stable")[:, :beam]
        ids, dist = np.take_along_axis(ids, near, 1), np.take_along_axis(dist, near, 1)
        chosen = self._diverse(np.maximum(ids, 0), dist, links)
        table[batch, :chosen.shape[1]] = chosen
        # links back: each neighbour chooses anew among its links and the nearest new ones
        row, col = np.nonzero(chosen >= 0)
        source, target = batch[row], chosen[row, col]
        gap = self._distances(self.vectors[source], self._norms[source], target[:, None])[:, 0]
        order = np.lexsort((gap, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        width = table.shape[1]
        new = np.full((len(nodes), width), -1, np.int64)
        fits = place < width
        new[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        old = table[nodes].astype(np.int64)
        new[(new[:, :, None] == old[:, None, :]).any(2)] = -1
        both = np.concatenate([old, new], 1)
        d = np.where(both >= 0, self._distances(self.vectors[nodes], self._norms[nodes], np.maximum(both, 0)), np.inf)
        order = np.argsort(d, axis=1, kind="stable")
        table[nodes] = self._diverse(np.maximum(np.take_along_axis(both, order, 1), 0), np.take_along_axis(d, order, 1), width)

    def search(self, points: np.ndarray, count: int, beam: int = 128) -> np.ndarray:
        """Ids of the ``count`` nearest vectors found for each point, -1 where there are fewer."""
        out = np.full((len(points), count), -1, np.int64)
        for i in range(0, len(points), _BATCH):
            block = points[i:i + _BATCH]
            found = self._beam(0, block, self._descend(block, 0), max(beam, count), len(self.vectors))[0][:, :count]
            out[i:i + _BATCH] = found
        return out
