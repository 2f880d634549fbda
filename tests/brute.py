"""Brute-force sequential implementations used to check the distributed operators."""

from __future__ import annotations

import numpy as np

R_KM = 6371.0088


def haversine_rad(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def dbscan_sequential(rows: list[tuple], eps_km: float, min_samples: int) -> list[int]:
    """Sequential DBSCAN on rows (order_key, lat, lon) -> label per row, clusters numbered by first core row."""
    n = len(rows)
    order = sorted(range(n), key=lambda i: rows[i][0])
    pos = {i: k for k, i in enumerate(order)}
    lat = np.array([r[1] for r in rows], dtype=float)
    lon = np.array([r[2] for r in rows], dtype=float)
    eps = eps_km / R_KM
    nbrs = []
    for i in range(n):
        nbrs.append(np.nonzero(haversine_rad(lat[i], lon[i], lat, lon) <= eps)[0])
    core = np.array([len(nb) >= min_samples for nb in nbrs])
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in order:
        if not core[i] or comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = c
        while stack:
            j = stack.pop()
            for k in nbrs[j]:
                if core[k] and comp[k] < 0:
                    comp[k] = c
                    stack.append(k)
        c += 1
    # Renumber clusters by the smallest position of any of their core rows.
    first = {}
    for i in range(n):
        if core[i]:
            first[comp[i]] = min(first.get(comp[i], n), pos[i])
    rank = {cid: r for r, cid in enumerate(sorted(first, key=lambda k: first[k]))}
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(rank[comp[i]])
        else:
            cands = [rank[comp[k]] for k in nbrs[i] if core[k]]
            labels.append(min(cands) if cands else -1)
    return labels
