"""Exact path-dependent Shapley attributions for the boosted tree models.

For a leaf with value ``v`` and path features ``D`` (``d`` distinct), let
``z_k`` be the product of child-to-parent cover ratios on the path's edges
that split on feature ``k`` and ``o_k(x)`` be 1 when row ``x`` follows all of
those edges.  Then

    base  = sum over leaves of  v * prod(z_k, k in D)
    phi_j = sum over leaves with j in D of  v * (o_j - z_j) *
            sum over S subset of D - {j} of
                |S|! (d - |S| - 1)! / d!  *  prod(o_k, k in S)  *  prod(z_k, k in D - S - {j})

which equals the path-dependent tree SHAP values (expected value under the
training cover distribution), so ``base + sum(phi) = prediction`` exactly.
Leaves of all trees of a model are stacked into arrays and evaluated for
all rows at once; paths are short (boosting depth), so the subset sum has
at most ``2^(depth-1)`` terms.
"""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np

from sentivol.operators.trees import Boosted


def _leaf_paths(model: Boosted, depth: int):
    """Stack every leaf of a single-model ``Boosted`` as padded edge arrays."""
    feats, thrs, rights, ratios, values = [], [], [], [], []
    lr = model.learning_rate
    for tb in model.rounds:
        feature, threshold, left = tb.feature[0], tb.threshold[0], tb.left[0]
        value, cover = tb.value[0], tb.cover[0]
        stack = [(0, [])]
        while stack:
            node, path = stack.pop()
            if feature[node] < 0:
                pad = depth - len(path)
                feats.append([e[0] for e in path] + [-1] * pad)
                thrs.append([e[1] for e in path] + [0.0] * pad)
                rights.append([e[2] for e in path] + [False] * pad)
                ratios.append([e[3] for e in path] + [1.0] * pad)
                values.append(lr * value[node])
                continue
            lo = left[node]
            for child, right in ((lo, False), (lo + 1, True)):
                ratio = cover[child] / cover[node] if cover[node] > 0 else 0.0
                stack.append((child, path + [(int(feature[node]), float(threshold[node]),
                                              right, ratio)]))
    return (np.array(feats, dtype=np.int64).reshape(-1, depth),
            np.array(thrs, dtype=np.float64).reshape(-1, depth),
            np.array(rights, dtype=bool).reshape(-1, depth),
            np.array(ratios, dtype=np.float64).reshape(-1, depth),
            np.array(values, dtype=np.float64))


def shap_values(model: Boosted, x: np.ndarray, depth: int, chunk: int = 1024):
    """Return ``(base_value, phi)`` for rows ``x`` (m, p) of a single-model ``Boosted``.

    ``base_value`` includes the model's starting value; ``phi`` is (m, p).
    """
    x = np.asarray(x, dtype=np.float64)
    m, p = x.shape
    ef, et, er, ez, ev = _leaf_paths(model, max(depth, 1))
    dpt = ef.shape[1]
    phi = np.zeros((m, p))
    base = float(model.base[0])
    for lo in range(0, len(ev), chunk):
        f, t, r, z, v = ef[lo:lo + chunk], et[lo:lo + chunk], er[lo:lo + chunk], \
            ez[lo:lo + chunk], ev[lo:lo + chunk]
        n_leaf = len(v)
        # Distinct features of each path become slots; repeated features share one.
        slot_feat = np.full((n_leaf, dpt), -1, np.int64)
        edge_slot = np.full((n_leaf, dpt), -1, np.int64)
        for i in range(n_leaf):
            seen: dict[int, int] = {}
            for e in range(dpt):
                if f[i, e] < 0:
                    continue
                s = seen.setdefault(int(f[i, e]), len(seen))
                slot_feat[i, s] = f[i, e]
                edge_slot[i, e] = s
        xv = x[:, np.maximum(f, 0)].transpose(1, 2, 0)            # (L, D, m)
        cond = np.where(r[:, :, None], xv >= t[:, :, None], xv < t[:, :, None])
        cond |= (f < 0)[:, :, None]
        o = np.ones((n_leaf, dpt, m))
        zs = np.ones((n_leaf, dpt))
        for s in range(dpt):
            on_slot = edge_slot == s
            o[:, s, :] = np.all(cond | ~on_slot[:, :, None], axis=1)
            zs[:, s] = np.prod(np.where(on_slot, z, 1.0), axis=1)
        valid = slot_feat >= 0
        d = valid.sum(axis=1)
        base += float(np.sum(v * np.prod(np.where(valid, zs, 1.0), axis=1)))
        for j in range(dpt):
            others = [k for k in range(dpt) if k != j]
            total = np.zeros((n_leaf, m))
            for size in range(len(others) + 1):
                for chosen in combinations(others, size):
                    ok = np.all(valid[:, list(chosen)], axis=1) if chosen else np.ones(n_leaf, bool)
                    with np.errstate(invalid="ignore"):
                        weight = np.array([factorial(size) * factorial(dd - size - 1) / factorial(dd)
                                           if dd > size else 0.0 for dd in d])
                    term = np.ones((n_leaf, m))
                    for k in chosen:
                        term *= o[:, k, :]
                    for k in others:
                        if k not in chosen:
                            term *= np.where(valid[:, k], zs[:, k], 1.0)[:, None]
                    total += np.where(ok, weight, 0.0)[:, None] * term
            contrib = (v * valid[:, j])[:, None] * (o[:, j, :] - zs[:, j][:, None]) * total
            fj = slot_feat[:, j]
            for feat in range(p):
                sel = fj == feat
                if sel.any():
                    phi[:, feat] += contrib[sel].sum(axis=0)
    return base, phi
