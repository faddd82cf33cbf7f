"""Tree ensembles stored as a node table: scoring and path-dependent TreeSHAP.

Scoring compiles every tree into nested ``CASE WHEN`` expressions, so the margin of a row is
an ordinary JVM expression evaluated inside the projection; no Python worker is involved.
Ensembles too large for that walk their trees with NumPy, a batch of rows at a time.

Explanations use path-dependent TreeSHAP (Lundberg, Erion and Lee, "Consistent
Individualized Feature Attribution for Tree Ensembles", 2018). The value function of one
tree is a sum over its leaves; for a leaf with value c and distinct path features F,

    v(S) = c * prod over f in F of (a_f if f in S else b_f),

where a_f is 1 when the row follows the path at every node on f (a null goes the node's
missing side) and b_f is the product of cover(child) / cover(node) over those nodes.
Shapley values are linear in the game, and for this product game they depend on the row
only through the bit pattern (a_f), f in F. Each leaf therefore gets a precomputed table
``phi[pattern, j]`` (at most 2^depth rows), and a row's explanation is a table lookup per
leaf, vectorised with NumPy over each Arrow batch inside ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditrisk.functions.columns import readable_label
from creditrisk.session import ship_package
from creditrisk.sources.bundle import check_trees


#: Nodes of the largest ensemble that is compiled. Spark can't compile an expression of many more, and interprets it.
COMPILED_NODES = 1_000


class TreeEnsemble:
    """An additive ensemble of binary trees over named features, in log-odds.

    ``nodes`` are dicts with tree_id, node_id, feature (None at a leaf), threshold,
    left_child, right_child, missing_left, value and cover. A row goes left when its value
    is at most the threshold; a null goes left when ``missing_left``.
    """

    def __init__(self, nodes: Sequence[dict], features: Sequence[str]):
        # A malformed tree (a leaf without value, a split without a child) fails here, before
        # any row is scored with it.
        check_trees(list(nodes))
        self.features = list(features)
        self.index = {f: i for i, f in enumerate(self.features)}
        self.trees: dict[int, dict[int, dict]] = {}
        for n in nodes:
            self.trees.setdefault(int(n["tree_id"]), {})[int(n["node_id"])] = n
        self._leaves = None

    # ----- scoring -------------------------------------------------------------------
    def _node_sql(self, tree: dict, node_id: int, column_of: Callable[[str], str]) -> str:
        n = tree[node_id]
        if n["feature"] is None:
            return f"{float(n['value'])!r}D"
        go_left = f"coalesce({column_of(n['feature'])} <= {float(n['threshold'])!r}D, {'true' if n['missing_left'] else 'false'})"
        left = self._node_sql(tree, int(n["left_child"]), column_of)
        right = self._node_sql(tree, int(n["right_child"]), column_of)
        return f"CASE WHEN {go_left} THEN {left} ELSE {right} END"

    def margin_sql(self, column_of: Callable[[str], str] | None = None) -> str:
        """SQL text of the margin: the sum over trees of nested CASE WHEN expressions."""
        column_of = column_of or (lambda f: f"`{f}`")
        parts = [f"({self._node_sql(self.trees[tid], 0, column_of)})" for tid in sorted(self.trees)]
        return " + ".join(parts) if parts else "0.0D"

    def margin(self, column_of: Callable[[str], str] | None = None) -> Column:
        """Sum over trees of the leaf value each row reaches, as one JVM expression unless the trees are many.

        ``column_of`` maps a feature name to the SQL column reference holding it. The
        expression is built as SQL text and parsed once, which keeps plan construction fast
        for ensembles with many nodes.
        """
        if sum(map(len, self.trees.values())) > COMPILED_NODES:
            return self._walked_margin(column_of or (lambda f: f"`{f}`"))
        return F.expr(self.margin_sql(column_of))

    def _walked_margin(self, column_of: Callable[[str], str]) -> Column:
        """The margin from NumPy, which follows all rows of a batch down one tree after the other."""
        trees = [self._tree_arrays(self.trees[tid]) for tid in sorted(self.trees)]

        def walk(*columns: pd.Series) -> pd.Series:
            x = np.stack([c.to_numpy(dtype=float) for c in columns])
            rows, values = np.arange(x.shape[1]), x.ravel()
            missing, total = np.isnan(values), np.zeros(len(rows))
            for levels, feature, threshold, missing_left, left, right, value in trees:
                at = np.zeros(len(rows), dtype=np.int64)
                for _level in range(levels):
                    cell = feature[at] * len(rows) + rows
                    at = np.where((values[cell] <= threshold[at]) | (missing[cell] & missing_left[at]), left[at], right[at])
                total += value[at]
            return pd.Series(total)

        # NaN is above every threshold, as in SQL; in a batch it would mean null.
        used = [F.nanvl(F.expr(column_of(f)).cast("double"), F.lit(math.inf)) for f in self.features]
        return F.pandas_udf(walk, "double")(*used)

    def _tree_arrays(self, tree: dict[int, dict]) -> tuple:
        """The levels of a tree, and by node its feature, threshold, missing side, children and value; a leaf is its own child."""
        place = {node_id: i for i, node_id in enumerate(sorted(tree))}
        nodes = [tree[node_id] for node_id in place]
        leaf = [n["feature"] is None for n in nodes]
        left, right = (np.array([i if end else place[int(n[side])] for i, (n, end) in enumerate(zip(nodes, leaf, strict=True))]) for side in ("left_child", "right_child"))
        levels, reached = 0, {0}
        while not all(leaf[i] for i in reached):
            levels, reached = levels + 1, {int(side[i]) for i in reached for side in (left, right)}
        feature = np.array([0 if end else self.index[n["feature"]] for n, end in zip(nodes, leaf, strict=True)])
        threshold, value = (np.array([float(n[k] or 0.0) for n in nodes]) for k in ("threshold", "value"))
        return levels, feature, threshold, np.array([bool(n["missing_left"]) for n in nodes]), left, right, value

    def margin_numpy(self, x: np.ndarray) -> np.ndarray:
        """Margins of a (rows, features) matrix with NaN for null (used in tests)."""
        out = np.zeros(x.shape[0])
        for tree in self.trees.values():
            node = np.zeros(x.shape[0], dtype=int)
            active = np.ones(x.shape[0], dtype=bool)
            while active.any():
                for nid in np.unique(node[active]):
                    n = tree[int(nid)]
                    rows = active & (node == nid)
                    if n["feature"] is None:
                        out[rows] += n["value"]
                        active &= ~rows
                        continue
                    v = x[rows, self.index[n["feature"]]]
                    left = np.where(np.isnan(v), bool(n["missing_left"]), v <= n["threshold"])
                    node[rows] = np.where(left, int(n["left_child"]), int(n["right_child"]))
        return out

    # ----- explanations --------------------------------------------------------------
    def base_value(self) -> float:
        """Sum over trees of the cover-weighted mean leaf value."""
        total = 0.0
        for leaf in self.leaves():
            total += leaf["value"] * leaf["weight"]
        return total

    def leaves(self) -> list[dict]:
        """Per leaf: value, weight (cover share), distinct path features with their conditions,
        b factors and the Shapley table over match patterns."""
        if self._leaves is not None:
            return self._leaves
        out = []
        for tid in sorted(self.trees):
            tree = self.trees[tid]
            root_cover = float(tree[0]["cover"])
            stack = [(0, [])]
            while stack:
                nid, path = stack.pop()
                n = tree[nid]
                if n["feature"] is None:
                    out.append(self._leaf_info(tid, n, path, root_cover))
                    continue
                cover = float(n["cover"])
                for side, child in (("left", int(n["left_child"])), ("right", int(n["right_child"]))):
                    ratio = float(tree[child]["cover"]) / cover if cover > 0 else 0.0
                    cond = (self.index[n["feature"]], float(n["threshold"]), bool(n["missing_left"]), side == "left", ratio, nid)
                    stack.append((child, path + [cond]))
        self._leaves = out
        return out

    def _leaf_info(self, tid: int, leaf: dict, path: list, root_cover: float) -> dict:
        feats: dict[int, dict] = {}
        weight = 1.0
        for fidx, thr, ml, left, ratio, nid in path:
            entry = feats.setdefault(fidx, {"conds": [], "b": 1.0})
            entry["conds"].append((nid, fidx, thr, ml, left))
            entry["b"] *= ratio
            weight *= ratio
        order = sorted(feats)
        b = np.array([feats[f]["b"] for f in order])
        value = float(leaf["value"])
        return {
            "tree": tid,
            "value": value,
            "weight": weight,
            "features": order,
            "conds": [feats[f]["conds"] for f in order],
            "table": shapley_table(value, b),
        }


def shapley_table(c: float, b: np.ndarray) -> np.ndarray:
    """Shapley values of the product game ``c * prod(a_f if f in S else b_f)`` for every
    0/1 pattern of a: an array (2^d, d)."""
    d = len(b)
    if d == 0:
        return np.zeros((1, 0))
    patterns = 1 << d
    bits = ((np.arange(patterns)[:, None] >> np.arange(d)) & 1).astype(float)
    w = np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])
    phi = np.zeros((patterns, d))
    for j in range(d):
        poly = np.zeros((patterns, d))
        poly[:, 0] = 1.0
        for f in range(d):
            if f == j:
                continue
            shifted = np.zeros_like(poly)
            shifted[:, 1:] = poly[:, :-1]
            poly = poly * b[f] + bits[:, f : f + 1] * shifted
        phi[:, j] = c * (bits[:, j] - b[j]) * (poly @ w)
    return phi


def shap_values(ensemble: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """Contributions (rows, features) of a (rows, features) matrix with NaN for null."""
    rows = x.shape[0]
    contrib = np.zeros((rows, len(ensemble.features)))
    go_left_cache: dict[tuple, np.ndarray] = {}
    for leaf in ensemble.leaves():
        if not leaf["features"]:
            continue
        pattern = np.zeros(rows, dtype=np.int64)
        for j, conds in enumerate(leaf["conds"]):
            match = np.ones(rows, dtype=bool)
            for nid, fidx, thr, ml, left in conds:
                key = (leaf["tree"], nid)
                gl = go_left_cache.get(key)
                if gl is None:
                    v = x[:, fidx]
                    gl = np.where(np.isnan(v), ml, v <= thr)
                    go_left_cache[key] = gl
                match &= gl if left else ~gl
            pattern |= match.astype(np.int64) << j
        values = leaf["table"][pattern]
        for j, fidx in enumerate(leaf["features"]):
            contrib[:, fidx] += values[:, j]
    return contrib


def explain(
    df: DataFrame,
    ensemble: TreeEnsemble,
    id_col: str,
    mode: str = "long",
    top_k: int = 10,
) -> DataFrame:
    """Per-row TreeSHAP over a wide feature table (``id_col`` plus every model feature).

    mode ``long``: one row per input row and feature (id, feature, contribution, base_value).
    mode ``top``: the ``top_k`` largest absolute contributions per row with rank, readable
    label and direction. mode ``waterfall``: ``top_k - 1`` largest features and the rest
    pooled, as running totals from the base value to the margin.
    Ties in |contribution| go to the feature earlier in model order.
    """
    features = ensemble.features
    base = ensemble.base_value()
    labels = [readable_label(f) for f in features]
    k = len(features)
    ensemble.leaves()

    def run(batches):
        import pandas as pd

        for pdf in batches:
            ids = pdf[id_col].to_numpy()
            x = pdf[features].to_numpy(dtype="float64", na_value=np.nan)
            c = shap_values(ensemble, x)
            n = len(ids)
            if mode == "long":
                yield pd.DataFrame(
                    {
                        id_col: np.repeat(ids, k),
                        "feature": np.tile(np.array(features, dtype=object), n),
                        "contribution": c.ravel(),
                        "base_value": np.full(n * k, base),
                    }
                )
                continue
            order = np.argsort(-np.abs(c), axis=1, kind="stable")
            if mode == "top":
                m = min(top_k, k)
                top = order[:, :m]
                vals = np.take_along_axis(c, top, axis=1)
                yield pd.DataFrame(
                    {
                        id_col: np.repeat(ids, m),
                        "rank": np.tile(np.arange(1, m + 1, dtype=np.int32), n),
                        "feature": np.array(features, dtype=object)[top.ravel()],
                        "label": np.array(labels, dtype=object)[top.ravel()],
                        "contribution": vals.ravel(),
                        "direction": np.where(vals.ravel() >= 0, "Increases Risk", "Reduces Risk"),
                    }
                )
            else:
                shown = min(top_k - 1, k)
                ranked = np.take_along_axis(c, order, axis=1)
                rest = ranked[:, shown:].sum(axis=1)
                steps_feat = [np.full(n, "other_features", dtype=object)]
                steps_val = [rest]
                for r in range(shown - 1, -1, -1):
                    steps_feat.append(np.array(features, dtype=object)[order[:, r]])
                    steps_val.append(ranked[:, r])
                vals = np.stack(steps_val, axis=1)
                ends = base + np.cumsum(vals, axis=1)
                starts = ends - vals
                n_steps = vals.shape[1]
                yield pd.DataFrame(
                    {
                        id_col: np.repeat(ids, n_steps),
                        "step": np.tile(np.arange(1, n_steps + 1, dtype=np.int32), n),
                        "feature": np.stack(steps_feat, axis=1).ravel(),
                        "contribution": vals.ravel(),
                        "start_value": starts.ravel(),
                        "end_value": ends.ravel(),
                    }
                )

    ship_package(df.sparkSession)
    id_type = df.schema[id_col].dataType.simpleString()
    schemas = {
        "long": f"{id_col} {id_type}, feature string, contribution double, base_value double",
        "top": f"{id_col} {id_type}, rank int, feature string, label string, contribution double, direction string",
        "waterfall": f"{id_col} {id_type}, step int, feature string, contribution double, start_value double, end_value double",
    }
    return df.select(id_col, *[F.col(f"`{f}`").cast("double").alias(f) for f in features]).mapInPandas(run, schemas[mode])
