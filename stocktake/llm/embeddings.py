"""Near-duplicate embeddings by cover trees.

Vectors of length 1 are linked when their cosine reaches a threshold, that is when their
distance is small enough. They are dealt out in blocks, and each block gets a cover tree:
nested levels of centres whose radii halve. Two trees are searched together from the top: a
pair of nodes is dropped when their covering radii show that even the nearest of their vectors
are too far apart, and else goes down to their children. So all links are found, and none is
given that isn't there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.components import connected_components
from stocktake.llm.storage import Scratch

_RADII = (1.0, 0.5, 0.25)
_CHUNK = 1 << 18


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _net(x: np.ndarray, radius: float) -> np.ndarray:
    """For each vector a centre within the radius; centres are their own and lie farther apart."""
    centre = np.full(len(x), -1)
    chosen: list[int] = []
    limit = 1 - radius * radius / 2
    for low in range(0, len(x), 512):
        part = np.arange(low, min(low + 512, len(x)))
        if chosen:
            near = x[part] @ x[chosen].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(part)), best] >= limit
            centre[part[covered]] = np.array(chosen)[best[covered]]
            part = part[~covered]
        near = x[part] @ x[part].T >= limit
        free = np.ones(len(part), bool)
        for k in range(len(part)):
            if free[k]:
                members = near[k] & free
                members[k] = True
                centre[part[members]] = part[k]
                free &= ~members
                chosen.append(int(part[k]))
    return centre


def _grow(block: pd.DataFrame) -> pd.DataFrame:
    """The cover tree of a block: for each vector the centre it belongs to at each level, coarse to fine."""
    x = _unit(block["vector"])
    at = np.arange(len(x))
    levels = []
    for radius in reversed(_RADII):
        centres = np.unique(at)
        at = centres[_net(x[centres], radius)][np.searchsorted(centres, at)]
        levels.append(at)
    return block.assign(centres=np.stack(levels[::-1], axis=1).tolist(), place=np.arange(len(x)))


class _Tree:
    """A block's levels: nodes by centre, their covering radius, all children, and where each node's begin."""

    def __init__(self, block: pd.DataFrame) -> None:
        block = block.sort_values("place")
        self.x, self.ids, self.copies = _unit(block["vector"]), block["id"].to_numpy(), block["copies"].to_numpy()
        levels = [*np.array(block["centres"].tolist()).T, np.arange(len(block))]
        self.levels = []
        for depth, centre in enumerate(levels):
            nodes, owner = np.unique(centre, return_inverse=True)
            order = np.argsort(owner, kind="stable")
            first = np.searchsorted(owner[order], np.arange(len(nodes)))
            far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.x, self.x[centre])))
            radius = np.maximum.reduceat(far[order], first)
            below = np.unique(levels[min(depth + 1, len(levels) - 1)])
            children = np.searchsorted(nodes, centre[below])
            down = np.argsort(children, kind="stable")
            self.levels.append((nodes, radius, down, np.searchsorted(children[down], np.arange(len(nodes) + 1))))


def _crossed(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members for each pair of groups; a group's members start at its place in ``first``."""
    m, n = first[a + 1] - first[a], second[b + 1] - second[b]
    pair = np.repeat(np.arange(len(a)), m * n)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(m * n) - m * n, m * n)
    return first[a][pair] + k // n[pair], second[b][pair] + k % n[pair]


def _search(s: _Tree, t: _Tree, reach: float, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in two trees that are linked, in parts."""
    leaves = len(s.levels) - 1
    reach += 1e-4  # for the rounding of single precision; leaves are compared in double
    tops, others = s.levels[0], t.levels[0]
    step = max(1, 8 * _CHUNK // len(others[0]))
    work = []
    x, y = s.x[tops[0]].astype(np.float32), t.x[others[0]].astype(np.float32)
    for low in range(0, len(x), step):
        far = (tops[1][low : low + step, None] + (others[1] + reach)).astype(np.float32)
        np.multiply(far, far, out=far)
        a, b = np.nonzero(x[low : low + step] @ y.T + far / 2 >= 1 - 1e-5)
        work.append((0, a + low, b))
    while work:
        depth, a, b = work.pop()
        if not len(a):
            continue
        u, v = s.levels[depth], t.levels[depth]
        sizes = np.cumsum((u[3][a + 1] - u[3][a]) * (v[3][b + 1] - v[3][b]))
        if sizes[-1] > _CHUNK and len(a) > 1:
            half = len(a) // 2
            work += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        i, j = _crossed(u[3], v[3], a, b)
        a, b = u[2][i], v[2][j]
        u, v = s.levels[depth + 1], t.levels[depth + 1]
        near = np.einsum("ij,ij->i", s.x[u[0][a]], t.x[v[0][b]])
        if depth + 1 == leaves:
            yield a[near >= cosine], b[near >= cosine]
        else:
            far = u[1][a] + v[1][b] + reach
            open_ = near >= 1 - far * far / 2
            work.append((depth + 1, a[open_], b[open_]))


def _least(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Hang linked places on the smallest one that they reach."""
    while len(a):
        low = np.minimum(parents[a], parents[b])
        np.minimum.at(parents, parents[a], low)
        np.minimum.at(parents, parents[b], low)
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]
        open_ = parents[a] != parents[b]
        a, b = a[open_], b[open_]


def near_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9, block_size: int = 4096) -> DataFrame:
    """For each row its ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose vector has at least this ``cosine`` with the row's,
    in double precision; equal vectors are linked. ``component_id`` is the smallest ``vec_id``
    that links lead to, and ``kept`` marks the row that has it. A vector that is null, empty or
    zero, or holds a null or non-finite value, is linked with nothing, and vectors of unequal
    length aren't with each other. An empty table gives no rows.
    """
    scratch = Scratch(vectors, "near-embeddings")
    values = F.transform(F.col(embedding), lambda v: v.cast("double"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"))
    sound = F.expr("coalesce(forall(vector, v -> v is not null and abs(v) < double('infinity')) and exists(vector, v -> v != 0), false)")
    distinct = rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = scratch.keep(distinct.withColumn("id", F.monotonically_increasing_id()))

    blocks = {r["size"]: -(-r["count"] // block_size) for r in distinct.groupBy(F.size("vector").alias("size")).count().collect()}
    if not blocks:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    count = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))[F.size("vector")]
    dealt = distinct.withColumn("blocks", count.cast("int")).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tree = "id long, copies long, vector array<double>, blocks int, block int, centres array<int>, place int"
    trees = scratch.keep(dealt.select("id", "copies", "vector", "blocks", "block").groupBy(F.size("vector"), "block").applyInPandas(lambda block: _grow(block), tree))
    # each block meets every block, itself included, in one task
    meetings = trees.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    reach = float(np.sqrt(2 - 2 * cosine))

    def meet(members: pd.DataFrame) -> pd.DataFrame:
        parts = [_Tree(b) for _, b in members.groupby("block")]
        s, t = parts[0], parts[-1]
        shift = 0 if s is t else len(s.ids)
        links = [np.zeros(len(s.ids)), np.zeros(len(t.ids))]
        parents = np.arange(shift + len(t.ids))
        if len(parts) == 2 or members["low"].iloc[0] == members["high"].iloc[0]:
            for a, b in _search(s, t, reach, cosine):
                links[0] += np.bincount(a, t.copies[b], minlength=len(s.ids))
                if shift:
                    links[1] += np.bincount(b, s.copies[a], minlength=len(t.ids))
                _least(parents, a, b + shift)
        ids = np.concatenate([s.ids, t.ids]) if shift else s.ids
        found = pd.DataFrame({"id": ids, "links": np.concatenate(links)[: len(ids)].astype(np.int64), "first": ids[parents]})
        return found[found["links"] > 0]

    met = scratch.keep(meetings.groupBy(F.size("vector"), "low", "high").applyInPandas(meet, "id long, links long, first long"))
    parts = connected_components(met.where("id != first").selectExpr("id as a", "first as b"), scratch)
    total = met.groupBy("id").agg(F.sum("links").alias("links"))
    label = distinct.select("id", "vector", "least").join(total, "id").join(parts, F.col("id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "id"))
    label = label.join(label.groupBy("part").agg(F.min("least").alias("component_id")), "part").select("vector", "links", "component_id")
    out = rows.join(label, "vector", "left").select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
