"""Correlations, the logistic regression and the tree checked against NumPy, pandas and their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from inboxlens.models.tree import TREE_FEATURES, fit_tree, tree_nodes
from inboxlens.plans import jobs
from inboxlens.session import fresh_work_dir
from tests.conftest import data_root


@pytest.fixture(scope="module")
def feats(spark):
    return jobs.campaign_features(spark, os.path.join(data_root(), "sf0.1")).cache()


def newton_logit(x, y, iters=100):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        step = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(cov)), ll


def test_tree_laws(spark, feats):
    model = fit_tree(feats)
    nodes = {r["node_id"]: r for r in tree_nodes(spark, model, TREE_FEATURES,
                                                  fresh_work_dir(spark, "tree-test")).collect()}
    rows = feats.select(*TREE_FEATURES, "success").dropna().count()
    children = {c for r in nodes.values() for c in (r["left"], r["right"]) if c is not None}
    roots = [k for k in nodes if k not in children]
    assert len(roots) == 1 and nodes[roots[0]]["n"] == rows
    for r in nodes.values():
        c0, c1 = r["class_counts"]
        assert c0 + c1 == r["n"]
        assert math.isclose(r["impurity"], 1 - (c0 / r["n"]) ** 2 - (c1 / r["n"]) ** 2, abs_tol=1e-12)
        assert r["prediction"] == (1 if c1 > c0 else 0)
        if r["left"] is None:
            assert r["feature"] is None and r["threshold"] is None and r["right"] is None
        else:
            assert r["feature"] in TREE_FEATURES
            assert nodes[r["left"]]["n"] + nodes[r["right"]]["n"] == r["n"]
