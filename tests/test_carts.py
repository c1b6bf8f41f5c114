"""Cart parsing and cart replay against plain-Python versions, on small carts built here
(all payloads and button presses below are made up for the test)."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from cartrank.operators import carts

PRODUCTS = ["prd_0000000001", "prd_0000000002", "prd_0000000003", "prd_0000000004"]

PAYLOADS = [
    ("c01", '{"prd_0000000001": 2, "prd_0000000002": 1}'),
    ("c02", '  {"prd_0000000001": 2.0, "prd_0000000003": "2"}\n'),
    ("c03", '{"prd_0000000001": 1.5, "prd_0000000002": 0, "prd_0000000003": -1}'),
    ("c04", '{"prd_0000000001": null, "prd_0000000002": true, "prd_0000000003": {"q": 1}}'),
    ("c05", '{"prd_0000000001": 1, "prd_0000000001": 3}'),
    ("c06", '{"prd_0000000001": 3, "prd_0000000001": 0}'),
    ("c07", '{"prd_9999999999": 1, "PRD_0000000002": 1, " prd_0000000003": 1}'),
    ("c08", "not-json"),
    ("c09", '{"prd_0000000001": 1'),
    ("c10", '["prd_0000000001", 1]'),
    ("c11", '"prd_0000000001"'),
    ("c12", "null"),
    ("c13", None),
    ("c14", "{}"),
    ("c15", '{"prd_0000000004": 12, "prd_0000000002": [1]}'),
    ("c16", '{"prd_0000000004": 1e1, "prd_0000000003": 2.50}'),
    ("c17", "\t{\"prd_0000000002\": 7}  "),
]


def _naive_lines(payloads, products):
    out = set()
    for cid, text in payloads:
        if text is None:
            continue
        try:
            obj = json.loads(text, object_pairs_hook=lambda pairs: dict(pairs))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for key, value in obj.items():
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                continue
            if value <= 0 or value != int(value) or key not in products:
                continue
            out.add((cid, key, int(value)))
    return out


def test_clean_carts_matches_python_parser(spark):
    raw = spark.createDataFrame(PAYLOADS, "context_id string, payload string")
    products = spark.createDataFrame([(p,) for p in PRODUCTS], "product_id string")
    got = {tuple(r) for r in carts.clean_carts(raw, products).collect()}
    assert got == _naive_lines(PAYLOADS, set(PRODUCTS))
    assert ("c05", "prd_0000000001", 3) in got
    assert not any(r[0] == "c06" for r in got)


def _naive_replay(actions, stock):
    seen = {}
    for row in actions:
        seen.setdefault((row[0], row[1]), row)
    by_ctx = defaultdict(list)
    for (cid, _), row in seen.items():
        by_ctx[cid].append(row)
    out = {}
    for cid, rows in by_ctx.items():
        q = defaultdict(int)
        for _, _, action, pid, delta in sorted(rows, key=lambda r: r[1]):
            if action == "reset":
                q.clear()
            elif action == "remove" and pid is not None and stock.get(pid, 0) > 0:
                q[pid] = 0
            elif action == "change" and pid is not None and delta is not None and stock.get(pid, 0) > 0:
                q[pid] = max(0, min(stock[pid], q[pid] + delta))
        for pid, n in q.items():
            if n > 0:
                out[(cid, pid)] = n
    return out


def test_replay_carts_matches_sequential_fold(spark):
    rng = random.Random(7)
    stock = {"prd_0000000001": 2, "prd_0000000002": 0, "prd_0000000003": 5, "prd_0000000004": 1}
    ids = list(stock) + ["prd_0000000099", None]
    actions = []
    for c in range(40):
        cid = f"ctx{c:02d}"
        n = rng.choice([1, 3, 10, 60])
        seqs = rng.sample(range(1, 200), n)
        for s in seqs:
            action = rng.choice(["change"] * 6 + ["remove", "reset", "RESET", "add", None])
            pid = None if action == "reset" else rng.choice(ids)
            delta = rng.choice([-3, -1, 1, 1, 2, 4, None]) if action == "change" else None
            actions.append((cid, s, action, pid, delta))
    actions += [actions[0], actions[5], actions[5]]
    actions.append(("stock2", 1, "change", "prd_0000000001", 1))
    actions.append(("stock2", 2, "change", "prd_0000000001", 1))
    actions.append(("stock2", 3, "change", "prd_0000000001", 1))
    actions.append(("stock2", 4, "change", "prd_0000000001", -1))
    rng.shuffle(actions)
    df = spark.createDataFrame(actions, "context_id string, seq long, action string, product_id string, delta int")
    feed_stock = spark.createDataFrame(list(stock.items()), "product_id string, stock int")
    got = {(r["context_id"], r["product_id"]): r["quantity"] for r in carts.replay_carts(df, feed_stock, chunk=16).collect()}
    want = _naive_replay(actions, stock)
    assert got == want
    assert got[("stock2", "prd_0000000001")] == 1
