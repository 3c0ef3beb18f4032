"""Road-network jobs: nearest camera (DuckDB), convoys and camera rank (plain Python)."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from roadlake.plans import network as N
from tests import brute
from tests.compare import assert_same, duck, norm


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_nearest_camera_matches_sql(spark, root):
    assert_same(N.nearest_camera(spark, root), duck(root), N.NEAREST_CAMERA_SQL) > 0


def test_nearest_camera_beyond_inline_limit(spark, sf001):
    from roadlake.operators.spatial import nearest
    from roadlake.sources.tables import table

    points = table(spark, sf001, "ticks").where("latitude IS NOT NULL AND longitude IS NOT NULL "
                                                "AND NOT isnan(latitude) AND NOT isnan(longitude)")
    points = points.dropDuplicates(["deviceId", "seq"])
    cams = table(spark, sf001, "cameras")
    inline = nearest(points, cams, ["deviceId", "seq"])
    chunked = nearest(points, cams, ["deviceId", "seq"], limit=7)
    assert Counter(tuple(norm(v) for v in r) for r in inline.collect()) == \
        Counter(tuple(norm(v) for v in r) for r in chunked.collect())


def _sightings(root):
    return [d for d in brute.decoded(root, "traffic_data")
            if d["deviceId"] is not None and d["cameraId"] is not None and d["timestamp"] is not None]


def test_convoys_equal_all_pairs_components(spark, root):
    s = _sightings(root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cam = defaultdict(list)
    for d in s:
        by_cam[d["cameraId"]].append(d)
    linked = set()
    for ds in by_cam.values():
        for i, a in enumerate(ds):
            for b in ds[i + 1:]:
                if a["deviceId"] != b["deviceId"] and abs((a["timestamp"] - b["timestamp"]).total_seconds()) <= 60:
                    linked |= {a["deviceId"], b["deviceId"]}
                    ra, rb = find(a["deviceId"]), find(b["deviceId"])
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for dev in linked:
        groups[find(dev)].append(dev)
    want = {(dev, min(g), len(g)) for g in groups.values() for dev in g}
    got = {tuple(r) for r in N.convoy_groups(spark, root).collect()}
    assert got == want


def test_camera_rank_solves_the_rank_equation(spark, root):
    seen, s = set(), []
    for d in brute.decoded(root, "traffic_data", copies_once=True):
        if d["deviceId"] is not None and d["cameraId"] is not None and d["timestamp"] is not None:
            s.append(d)
    by_dev = defaultdict(list)
    for d in s:
        by_dev[d["deviceId"]].append(d)
    w = Counter()
    for ds in by_dev.values():
        ds.sort(key=lambda d: (norm(d["timestamp"]), d["id"] is not None, d["id"] or ""))
        for a, b in zip(ds, ds[1:]):
            if a["cameraId"] != b["cameraId"]:
                w[(a["cameraId"], b["cameraId"])] += 1
    nodes = sorted({x for e in w for x in e})
    got = {r["cameraId"]: r["rank"] for r in N.camera_transition_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    if not nodes:
        return
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    out = Counter()
    for (a, _), c in w.items():
        out[a] += c
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] += c / out[a]
    dangling = np.array([1.0 if out[c] == 0 else 0.0 for c in nodes])
    # r = 0.15/N + 0.85 (M r + (d . r)/N), with sum(r) = 1, solved directly.
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    for c in nodes:
        assert abs(got[c] - r[idx[c]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("cell", [0.001, 0.01, 0.05, 0.5, 5.0])
def test_nearest_camera_grid_is_exact_at_any_cell_size(spark, sf001, cell):
    from roadlake.operators.spatial import nearest
    from roadlake.sources.tables import table

    points = table(spark, sf001, "ticks").where("latitude IS NOT NULL AND longitude IS NOT NULL "
                                                "AND NOT isnan(latitude) AND NOT isnan(longitude)")
    points = points.dropDuplicates(["deviceId", "seq"])
    cams = table(spark, sf001, "cameras")
    grid = nearest(points, cams, ["deviceId", "seq"], cell=cell)
    brute_force = nearest(points, cams, ["deviceId", "seq"], limit=1000, cell=1e9)
    assert Counter(tuple(norm(v) for v in r) for r in grid.collect()) == \
        Counter(tuple(norm(v) for v in r) for r in brute_force.collect())


def test_components_of_long_chains_and_stars(spark):
    from roadlake.operators.graphs import connected_components

    # Made-up graph: a 300-vertex path given in shuffled order, a star, and a pair.
    import random

    chain = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(299)]
    random.Random(1).shuffle(chain)
    star = [("s-hub", f"s{i:03d}") for i in range(50)]
    links = chain + star + [("x1", "x2")]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in links], "a string, b string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert {v: c for v, c in got.items() if v.startswith("p")} == {f"p{i:04d}": "p0000" for i in range(300)}
    assert {c for v, c in got.items() if v.startswith("s")} == {"s-hub"}
    assert got["x1"] == got["x2"] == "x1"
