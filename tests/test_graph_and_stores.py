import pytest

from ledgerloom.operators.graph import order_identity_clusters
from ledgerloom.plans import reports
from ledgerloom.plans.ledger import Ledger
from ledgerloom.sources.tables import SchemaMismatch, union_stores


def _brute_clusters(orders, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o in orders:
        find(("o",) + o)
    for s, o, p in edges:
        a, b = find(("o", s, o)), find(("p", s, p))
        if a != b:
            parent[a] = b
    comps = {}
    for o in orders:
        comps.setdefault(find(("o",) + o), []).append(o)
    out = {}
    for members in comps.values():
        cid = min(m[1] for m in members)
        for m in members:
            out[m] = (cid, len(members))
    return out


def test_clusters_follow_chains_and_stay_in_store(spark):
    orders = spark.createDataFrame(
        [("a", 1, 100), ("a", 2, None), ("a", 3, 300), ("a", 4, None), ("b", 1, 100)],
        "store_id string, order_id bigint, platform_order_id bigint")
    id_map = spark.createDataFrame(
        [("a", 2, 100, "x", None), ("a", 2, 300, "x", None), ("a", 9, 300, "x", None)],
        "store_id string, order_id bigint, platform_order_id bigint, source string, seen_at timestamp")
    got = {(r["store_id"], r["order_id"]): (r["cluster_id"], r["cluster_size"])
           for r in order_identity_clusters(orders, id_map).collect()}
    assert got == {("a", 1): (1, 3), ("a", 2): (1, 3), ("a", 3): (1, 3), ("a", 4): (4, 1), ("b", 1): (1, 1)}


def test_clusters_match_union_find_on_tables(spark, data_dir):
    lg = Ledger(spark, f"{data_dir}/sf0.001")
    orders = lg.orders.select("store_id", "order_id", "platform_order_id")
    got = {(r["store_id"], r["order_id"]): (r["cluster_id"], r["cluster_size"])
           for r in order_identity_clusters(lg.orders, lg.t.order_id_map).collect()}
    keys = [(r[0], r[1]) for r in orders.select("store_id", "order_id").collect()]
    known = set(keys)
    edges = [(r[0], r[1], r[2]) for r in orders.where("platform_order_id IS NOT NULL").collect()]
    edges += [(r[0], r[1], r[2]) for r in lg.t.order_id_map.select("store_id", "order_id", "platform_order_id").collect()
              if (r[0], r[1]) in known]
    assert got == _brute_clusters(keys, edges)


def test_union_stores_tags_rows_and_refuses_mismatch(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v bigint")
    b = spark.createDataFrame([(2, "y")], "v bigint, k string")
    out = union_stores({"s2": b, "s1": a})
    assert out.columns == ["store_id", "k", "v"]
    assert sorted(out.collect()) == [("s1", "x", 1), ("s2", "y", 2)]
    with pytest.raises(SchemaMismatch):
        union_stores({"s1": a, "s2": spark.createDataFrame([("x", 1)], "k string, v int")})


def test_store_scoped_read_pushes_the_store_filter(spark, data_dir):
    df = reports.store_scoped_read(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id," in plan
    assert df.select("store_id").distinct().count() == 1
