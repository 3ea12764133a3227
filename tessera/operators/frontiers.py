"""Per-segment frontier analysis: Pareto fronts and input-oriented DEA efficiency.

Both need every member of a segment at once.  Fronts run as a grouped pandas function
over segments, which the data keeps to a few hundred rows; efficiency takes whole
segments by the thousand rows, so that small ones share each NumPy step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.simplex import minimize
from tessera.session import spread

_EPS = 1e-11
_BLOCK = 1_000_000  # pairs of a weight set and a unit compared at a time


def _fronts(values: np.ndarray) -> np.ndarray:
    le = (values[:, None, :] <= values[None, :, :]).all(axis=2)
    lt = (values[:, None, :] < values[None, :, :]).any(axis=2)
    dominates = le & lt
    front = np.full(len(values), -1, dtype=np.int32)
    remaining = np.arange(len(values))
    k = 0
    while remaining.size:
        sub = dominates[np.ix_(remaining, remaining)]
        free = ~sub.any(axis=0)
        front[remaining[free]] = k
        remaining = remaining[~free]
        k += 1
    return front


def pareto_fronts(alts: DataFrame, objectives: Sequence[tuple[str, float]], key: str = "alt_id",
                  by: str = "segment") -> DataFrame:
    """Front number (0 = non-dominated) of each alternative within its segment, all objectives minimized.

    ``objectives`` pairs a column with a sign (+1 to minimize, -1 to maximize).
    """
    cols = [c for c, _ in objectives]
    signs = np.array([s for _, s in objectives], dtype=float)
    out_schema = f"{key} long, {by} string, front int"

    def per_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf[cols].to_numpy(dtype=float) * signs
        return pd.DataFrame({key: pdf[key].astype("int64"), by: pdf[by], "front": _fronts(vals)})

    return alts.select(key, by, *cols).groupBy(by).applyInPandas(per_segment, out_schema)


def _matches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all pairs of equal values; ``b`` is sorted."""
    low = np.searchsorted(b, a)
    n = np.searchsorted(b, a, side="right") - low
    i = np.repeat(np.arange(len(a)), n)
    return i, np.arange(len(i)) + np.repeat(low - np.cumsum(n) + n, n)


def _worst_cuts(rays: np.ndarray, owner: np.ndarray, cuts: np.ndarray, cut_owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By ray: the least slack that any cut of its owner leaves it, and the first cut that does so."""
    least, at = np.zeros(len(rays)), np.full(len(rays), -1)
    ends = np.cumsum(np.searchsorted(cut_owner, owner, side="right") - np.searchsorted(cut_owner, owner))
    for part in np.split(np.arange(len(rays)), np.flatnonzero(np.diff(ends // _BLOCK)) + 1):
        i, k = _matches(owner[part], cut_owner)
        if len(i):
            slack = sum(rays[part, c][i] * cuts[k, c] for c in range(cuts.shape[1]))
            first = np.flatnonzero(np.diff(i, prepend=-1))
            low = np.minimum.reduceat(slack, first)
            n = np.diff(first, append=len(i))
            met = part[i[first]]
            least[met], at[met] = low, np.minimum.reduceat(np.where(slack == np.repeat(low, n), k, len(cuts)), first)
    return least, at


def _weight_sets(x: np.ndarray, y: np.ndarray, owner: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By owner (0 to ``owners`` - 1, sorted), the extreme weight sets (inputs, then outputs) that score none of its units above 1.

    Returns the sets, their owners, and the units that bound them.  Each owner starts from one weight at a time
    and cuts the cone of weights by the unit that breaks the limit most, until none does.  Few units ever cut, so
    the work grows with the units, not with their pairs.  All owners take a step together.
    """
    cuts = np.hstack([x, -y])
    cuts = cuts / np.abs(cuts).sum(axis=1, keepdims=True)
    d = cuts.shape[1]
    rays, of = np.tile(np.eye(d), (owners, 1)), np.repeat(np.arange(owners), d)
    touches = rays == 0  # by ray: the weights that are zero, then the cuts that it lies on
    least, worst = _worst_cuts(rays, of, cuts, owner)
    done, bounding = [], []
    while True:
        bad = np.flatnonzero(least < -_EPS)
        bad = bad[np.lexsort((worst[bad], least[bad], of[bad]))]
        cut_owners, at = np.unique(of[bad], return_index=True)
        cut = np.full(owners, -1)
        cut[cut_owners] = worst[bad[at]]
        live = cut[of] >= 0
        done.append((rays[~live], of[~live]))
        if not live.any():
            break
        bounding.append(cut[cut_owners])
        rays, of, touches, least, worst = (v[live] for v in (rays, of, touches, least, worst))
        s = (rays * cuts[cut[of]]).sum(axis=1)
        above, below = np.flatnonzero(s > _EPS), np.flatnonzero(s < -_EPS)
        i, j = _matches(of[above], of[below])
        i, j = above[i], below[j]
        # two rays span an edge of the cone if no third one touches all that both touch
        bits = np.packbits(touches, axis=1)
        shared = bits[i] & bits[j]
        near = np.bitwise_count(shared).sum(axis=1) >= d - 2
        i, j, shared = i[near], j[near], shared[near]
        edge = np.zeros(len(i), dtype=bool)
        order = np.argsort(of[i], kind="stable")
        for part in np.array_split(order, 1 + len(order) * bits.shape[1] // 4096):
            pair, ray = _matches(of[i[part]], of)
            held = (shared[part][pair] & ~bits[ray] == 0).all(axis=1)
            edge[part] = np.bincount(pair[held], minlength=len(part)) == 2
        i, j = i[edge], j[edge]
        new = s[i, None] * rays[j] - s[j, None] * rays[i]
        new /= new.sum(axis=1, keepdims=True)
        keep = s >= -_EPS
        touches = np.vstack([np.column_stack([touches[keep], s[keep] <= _EPS]),
                             np.column_stack([touches[i] & touches[j], np.ones(len(new), dtype=bool)])])
        found = _worst_cuts(new, of[i], cuts, owner)
        rays, of, least, worst = (np.concatenate(v) for v in ((rays[keep], new), (of[keep], of[i]), (least[keep], found[0]),
                                                              (worst[keep], found[1])))
        order = np.argsort(of, kind="stable")
        rays, of, touches, least, worst = (v[order] for v in (rays, of, touches, least, worst))
    rays, of = (np.concatenate(v) for v in zip(*done))
    order = np.lexsort((*rays.round(9).T, of))
    return rays[order], of[order], np.concatenate([*bounding, np.zeros(0, dtype=int)]).astype(int)


def _ratio(gain: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weighted outputs over weighted inputs; infinite where outputs need no input."""
    return np.divide(gain, cost, out=np.where(gain > 0, np.inf, 0.0), where=cost > 0)


def _scores(rays: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The score of each unit under each weight set (weight set x unit)."""
    return _ratio(rays[:, x.shape[1]:] @ y.T, rays[:, :x.shape[1]] @ x.T)


def _super_scores(x: np.ndarray, y: np.ndarray, owner: np.ndarray, owners: int, bounding: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """For each bounding unit, its best score when it does not bound the weights of its owner itself.

    Only weights that score it at least 1 can raise its score, so its own limit is turned round.  That leaves a small part
    of the weights, which few of the other units cut.
    """
    rest = np.setdiff1d(np.arange(len(x)), bounding)
    # without one of them, only the others and those that bound the rest can matter
    near = np.concatenate([bounding, rest[_weight_sets(x[rest], y[rest], owner[rest], owners)[2]]])
    near = near[np.argsort(owner[near], kind="stable")]
    out = scores[bounding]
    sizes = np.bincount(owner[near], minlength=owners)[owner[bounding]]
    for part in np.split(np.arange(len(bounding)), np.flatnonzero(np.diff(np.cumsum(sizes) // _BLOCK)) + 1):
        left_out = bounding[part]
        case, other = _matches(owner[left_out], owner[near])
        other = near[other]
        side = np.where(other == left_out[case], -1.0, 1.0)[:, None]
        rays, of, _ = _weight_sets(side * x[other], side * y[other], case, len(part))
        score = _ratio((rays[:, x.shape[1]:] * y[left_out[of]]).sum(axis=1), (rays[:, :x.shape[1]] * x[left_out[of]]).sum(axis=1))
        np.maximum.at(out, part[of], score)
    return out


def _peer_mixes(rays: np.ndarray, best: np.ndarray, x: np.ndarray, y: np.ndarray, owner: np.ndarray, theta: np.ndarray,
                units: np.ndarray, bounding: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peers of the units and their weights, as columns unit, peer and weight, sorted by unit.

    Only units that score 1 under a unit's best weight set can be its peers, and only measures with weight zero can have slack.
    """
    n_in = x.shape[1]
    used, first, case = np.unique(best[units], return_index=True, return_inverse=True)
    weights, bounding = rays[used], np.sort(bounding)
    i, k = _matches(owner[units[first]], owner[bounding])
    k = bounding[k]
    tight = _ratio((weights[i, n_in:] * y[k]).sum(axis=1), (weights[i, :n_in] * x[k]).sum(axis=1)) > 1 - 1e-9
    free, measure = np.nonzero(weights <= _EPS)
    row = np.concatenate([i[tight], free])
    order = np.argsort(row, kind="stable")
    row = row[order]
    at = np.arange(len(row)) - np.searchsorted(row, row)
    slack = np.diag(np.where(np.arange(rays.shape[1]) < n_in, 1.0, -1.0))
    a = np.zeros((len(used), rays.shape[1], at.max(initial=0) + 1))
    a[row, :, at] = np.vstack([np.hstack([x, y])[k[tight]], slack[measure]])[order]
    who = np.full((len(used), a.shape[2]), -1)
    who[row, at] = np.concatenate([k[tight], np.full(len(free), -1)])[order]
    b = np.hstack([x[units] * theta[units, None], y[units]])
    mix = (np.linalg.pinv(a)[case] @ b[:, :, None])[:, :, 0]
    for n in np.flatnonzero((mix < -1e-9 * (1 + np.abs(mix).max(axis=1, initial=0.0))[:, None]).any(axis=1)):  # more peers than needed
        columns = a[case[n]][:, :np.count_nonzero(row == case[n])]
        found = minimize(np.ones(columns.shape[1]), columns, b[n])
        if found is not None:
            mix[n, :columns.shape[1]] = found[1]
    u, c = np.nonzero((who[case] >= 0) & (mix > 1e-12))
    return units[u], who[case[u], c], mix[u, c]


def _whole_groups(frames: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``by``, cut anew so that no group is in two frames."""
    held: list[pd.DataFrame] = []
    for pdf in frames:
        if pdf.empty:
            continue
        group = pd.factorize(pd.concat([*(h[by].iloc[-1:] for h in held[-1:]), pdf[by]]), use_na_sentinel=False)[0]
        last = (group == group[-1])[-len(pdf):]
        if held and group[0] != group[-1]:
            yield pd.concat([*held, pdf[~last]], ignore_index=True)
            held = []
        elif not last.all():
            yield pdf[~last].reset_index(drop=True)
        held.append(pdf[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def dea(alts: DataFrame, inputs: Sequence[str], outputs: Sequence[str], key: str = "alt_id",
        by: str = "segment") -> DataFrame:
    """CCR input-oriented efficiency, super-efficiency, peer weights and cross-efficiency.

    A unit's efficiency is its best score under any multipliers that score no unit of its segment above 1.
    The best is reached at an extreme multiplier set.  There are few of these and many units share each, so
    they are listed once per segment.  Cross-efficiency is a unit's mean score over the optimal sets of all
    units, its own included; a unit with several takes the first in the order of the weights.
    """
    schema = (f"{key} long, {by} string, efficiency double, super_efficiency double, "
              f"peers array<struct<peer_id:long,weight:double>>, multipliers array<double>, "
              f"cross_efficiency double")

    def score(pdf: pd.DataFrame) -> pa.RecordBatch:
        owner = pd.factorize(pdf[by], use_na_sentinel=False)[0]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(starts, append=len(pdf))
        x = pdf[list(inputs)].to_numpy(dtype=float)
        y = pdf[list(outputs)].to_numpy(dtype=float)
        in_scale, out_scale = (np.add.reduceat(v, starts) / sizes[:, None] for v in (x, y))
        x, y = x / in_scale[owner], y / out_scale[owner]
        ids = pdf[key].astype("int64").to_numpy()
        rays, ray_owner, bounding = _weight_sets(x, y, owner, len(starts))
        first_ray = np.searchsorted(ray_owner, np.arange(len(starts) + 1))
        eff, cross, best = np.empty(len(pdf)), np.empty(len(pdf)), np.empty(len(pdf), dtype=int)
        for g, (start, size) in enumerate(zip(starts, sizes)):
            own = slice(start, start + size)
            scores = _scores(rays[first_ray[g]:first_ray[g + 1]], x[own], y[own])
            theta = scores.max(axis=0)
            chosen = (scores >= theta - 1e-9).argmax(axis=0)
            eff[own] = np.minimum(theta, 1.0)
            best[own] = first_ray[g] + chosen
            cross[own] = np.bincount(chosen, minlength=len(scores)) @ scores / size
        own, below = np.flatnonzero(eff >= 1 - 1e-9), np.flatnonzero(eff < 1 - 1e-9)
        unit, peer, share = (np.concatenate(v) for v in zip((own, own, np.ones(len(own))),
                                                            _peer_mixes(rays, best, x, y, owner, eff, below, bounding)))
        order = np.argsort(unit, kind="stable")
        mixes = pa.StructArray.from_arrays([pa.array(ids[peer[order]]), pa.array(share[order])], ["peer_id", "weight"])
        sup = eff.copy()
        sup[bounding] = _super_scores(x, y, owner, len(starts), bounding, eff)
        weights = rays[best]
        mult = (weights / (weights[:, :len(inputs)] * x).sum(axis=1, keepdims=True)
                / np.hstack([in_scale, out_scale])[owner])
        ends = np.arange(len(pdf) + 1, dtype=np.int32)
        return pa.RecordBatch.from_pydict({
            key: ids, by: pa.array(pdf[by], pa.string(), from_pandas=True), "efficiency": eff,
            "super_efficiency": pa.array(sup, mask=~np.isfinite(sup)),
            "peers": pa.ListArray.from_arrays(np.searchsorted(unit[order], ends).astype(np.int32), mixes),
            "multipliers": pa.ListArray.from_arrays(ends * mult.shape[1], mult.ravel()), "cross_efficiency": cross})

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(score, _whole_groups((b.to_pandas() for b in batches), by))

    rows = spread(alts.select(key, by, *inputs, *outputs), by).sortWithinPartitions(by, key)
    return rows.mapInArrow(score_all, schema)


def dea_targets(scores: DataFrame, alts: DataFrame, inputs: Sequence[str], outputs: Sequence[str],
                key: str = "alt_id") -> DataFrame:
    """For units with efficiency < 1: peer-weighted target inputs/outputs and the input cuts needed."""
    ineff = scores.where(F.col("efficiency") < 1 - 1e-9).select(key, "efficiency", F.explode("peers").alias("p"))
    peers = alts.select(F.col(key).alias("peer_id"), *[F.col(c).alias(f"peer_{c}") for c in [*inputs, *outputs]])
    j = ineff.select(key, "efficiency", "p.peer_id", "p.weight").join(peers, "peer_id")
    targets = j.groupBy(key, "efficiency").agg(*[F.sum(F.col("weight") * F.col(f"peer_{c}")).alias(f"target_{c}")
                                                for c in [*inputs, *outputs]])
    own = alts.select(key, *inputs)
    out = targets.join(own, key)
    for c in inputs:
        out = out.withColumn(f"cut_{c}", F.col(c) - F.col(f"target_{c}"))
    return out.drop(*inputs)
