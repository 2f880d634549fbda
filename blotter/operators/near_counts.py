"""Weight of the points around each probe on the unit sphere, counted block by block.

The probes are halved into ever smaller blocks.  Points near enough to a whole block
are added once for all its probes, points too far from it are left out, and only the
narrow ring between the two is passed on to its halves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK = 128  # blocks of at most so many probes are compared point by point
STRIP = 256  # with so many points at a time


def _rim_weight(own: np.ndarray, block: np.ndarray, near: np.ndarray, around: np.ndarray, weights: np.ndarray,
                chord: float, slack: float, near_tie: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Weight of the points ``near`` within reach of each probe in ``own``, compared one by one."""
    found = np.zeros(own.size)
    margin = 2 * slack * chord ** 2
    # One product gives the squared distance less the squared chord.
    left = np.vstack([-2 * block, (block ** 2).sum(axis=0), np.ones(own.size)]).T
    right = np.vstack([around, np.ones(near.size), (around ** 2).sum(axis=0) - chord ** 2])
    for start in range(0, near.size, STRIP):
        strip = near[start:start + STRIP]
        over = left @ right[:, start:start + STRIP]
        found += (over <= -margin).astype(np.float64) @ weights[strip]
        i, j = np.nonzero(np.abs(over) < margin)
        if i.size:
            np.add.at(found, i, np.where(near_tie(own[i], strip[j]), weights[strip[j]], 0))
    return found


def weight_within(probes: np.ndarray, points: np.ndarray, weights: np.ndarray, chord: float, slack: float,
                  near_tie: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Per probe, the summed weight of the points within ``chord``; both arrays have rows x, y, z.

    ``near_tie(probe numbers, point numbers)`` decides the pairs whose distance equals
    the chord up to the relative ``slack``.
    """
    total = np.zeros(probes.shape[1])
    lo, hi = chord * (1 - slack), chord * (1 + slack)
    todo = [(np.arange(probes.shape[1]), np.arange(points.shape[1]))] if probes.size else []
    while todo:
        own, near = todo.pop()
        block = probes.take(own, axis=1)
        low, high = block.min(axis=1), block.max(axis=1)
        centre = (low + high) / 2
        block = block - centre[:, None]
        radius = np.sqrt((block ** 2).sum(axis=0).max())
        around = points.take(near, axis=1) - centre[:, None]
        far = np.sqrt((around ** 2).sum(axis=0))
        total[own] += weights[near[far < lo - radius]].sum()
        ring = np.flatnonzero((far >= lo - radius) & (far <= hi + radius))
        near = near[ring]
        if not near.size:
            continue
        if own.size > BLOCK:
            order = np.argpartition(block[np.argmax(high - low)], own.size // 2)
            todo += [(own[order[:own.size // 2]], near), (own[order[own.size // 2:]], near)]
            continue
        total[own] += _rim_weight(own, block, near, around[:, ring], weights, chord, slack, near_tie)
    return total
