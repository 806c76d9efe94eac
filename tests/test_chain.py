"""Chain structure operators against a brute-force walk over a small block graph."""

import datetime as dt
from decimal import Decimal

import pytest

from chainlens.operators import chain

ZERO = "0" * 64

# Made-up block graph: genesis g, main line g-a-b-c, a fork at a (x, then y with an
# equal-work tie against c), a gap (p's parent m is missing), and a repeated row.
EDGES = [
    ("g", ZERO, 5), ("a", "g", 5), ("b", "a", 5), ("c", "b", 5),
    ("x", "a", 3), ("y", "x", 7),
    ("p", "m", 2), ("q", "p", 0), ("r", "p", 1), ("s", "r", 0),
    ("c", "b", 5),
]


@pytest.fixture(scope="module")
def blocks(spark):
    rows = [(h, p, "m" + h, dt.datetime(2015, 1, 1, 0, i), Decimal(w), 1, 1)
            for i, (h, p, w) in enumerate(EDGES)]
    return spark.createDataFrame(rows, "block_hash string, prev_hash string, merkle_root string, "
                                       "block_time timestamp, work decimal(38,0), version bigint, "
                                       "tx_count int")


def _walk():
    nodes = {h: (p, w) for h, p, w in EDGES}
    out = {}
    for h in nodes:
        height, work, cur = 0, nodes[h][1], h
        while nodes[cur][0] in nodes:
            cur = nodes[cur][0]
            height += 1
            work += nodes[cur][1]
        out[h] = (cur, height, work)
    return nodes, out


def _ancestors(nodes, tip):
    seen = [tip]
    while nodes[seen[-1]][0] in nodes:
        seen.append(nodes[seen[-1]][0])
    return set(seen)


def test_heights_and_roots(blocks):
    _, want = _walk()
    got = {r.block_hash: (r.root_hash, r.height) for r in chain.block_heights(blocks).collect()}
    assert got == {h: (root, height) for h, (root, height, _) in want.items()}


def test_best_chain_and_stale_blocks(blocks):
    nodes, depth = _walk()
    best = min(depth, key=lambda h: (-depth[h][2], h))
    want_main = {h: (depth[h][1], depth[h][2]) for h in _ancestors(nodes, best)}
    got_main = {r.block_hash: (r.height, int(r.chain_work)) for r in chain.main_chain(blocks).collect()}
    assert got_main == want_main
    on_branch = set()
    for root in {d[0] for d in depth.values()}:
        members = [h for h in depth if depth[h][0] == root]
        tip = min(members, key=lambda h: (-depth[h][2], h))
        on_branch |= _ancestors(nodes, tip)
    got_stale = {r.block_hash for r in chain.stale_blocks(blocks).collect()}
    assert got_stale == set(depth) - on_branch


def test_segments_and_forks(blocks):
    _, depth = _walk()
    segments = {r.root_hash: (r.root_prev_hash, r.blocks, r.max_height, r.tips)
                for r in chain.chain_segments(blocks).collect()}
    assert segments == {"g": (ZERO, 6, 3, 2), "p": ("m", 4, 2, 2)}
    forks = {r.parent_hash: (r.children, r.parent_present)
             for r in chain.fork_points(blocks).collect()}
    assert forks == {"a": (2, True), "p": (2, True)}
