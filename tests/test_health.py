import datetime as dt

from builders import ts
from ledgerloom import schemas
from ledgerloom.operators import health

AS_OF = "2026-01-01T00:00:00Z"


def _runs(spark, rows):
    return spark.createDataFrame(
        [(s, rid, p, ts(t), ok, None, None) for s, rid, p, t, ok in rows], schemas.INTEGRATION_RUNS)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, schemas.INTEGRATION_CATALOG)


def test_watchdog_statuses_and_store_flag(spark):
    cat = _catalog(spark, [("s1", p, 3600) for p in ("orders", "ads", "payments", "velocity", "itl", "tracking")]
                   + [("s2", "orders", 3600), ("s2", "ads", 21600), ("s2", "orders", 3600)])
    good = [("s1", i, p, "2025-12-31T23:30:00+00:00", True)
            for i, p in enumerate(("orders", "ads", "payments", "velocity", "itl", "tracking"))]
    runs = _runs(spark, good + [
        ("s2", 10, "orders", "2025-12-31T22:00:00+00:00", True),  # exactly two cadences: healthy
        ("s2", 11, "ads", "2025-12-31T11:59:59+00:00", True),  # just over 2 x 6 hours: stale
        ("s2", 12, "legacy_sync", "2025-12-31T23:00:00+00:00", False),  # not in the catalog
    ])
    got = {(r["store_id"], r["pipeline"]): (r["status"], r["all_healthy"])
           for r in health.pipeline_health(runs, cat, AS_OF).collect()}
    assert all(v == ("healthy", True) for k, v in got.items() if k[0] == "s1") and len(got) == 8
    assert got[("s2", "orders")] == ("healthy", False)
    assert got[("s2", "ads")] == ("stale", False)
    # remove one pipeline's runs: the store is no longer all healthy
    fewer = runs.where("NOT (store_id = 's1' AND pipeline = 'itl')")
    got2 = {(r["store_id"], r["pipeline"]): (r["status"], r["all_healthy"])
            for r in health.pipeline_health(fewer, cat, AS_OF).collect()}
    assert got2[("s1", "itl")] == ("missing", False) and got2[("s1", "orders")] == ("healthy", False)


def test_failing_last_run_and_tie_on_run_ts(spark):
    cat = _catalog(spark, [("s", "orders", 3600)])
    runs = _runs(spark, [("s", 1, "orders", "2025-12-31T23:00:00+00:00", True),
                         ("s", 2, "orders", "2025-12-31T23:00:00+00:00", False),
                         ("s", 3, "orders", "2025-12-31T23:30:00+00:00", None)])
    r = health.pipeline_health(runs, cat, AS_OF).collect()[0]
    assert r["status"] == "failing" and str(r["last_success_ts"]) == "2025-12-31 23:00:00"


def _brute_uptime(runs, cadence, first, last):
    hours = []
    h = first
    while h <= last:
        hours.append(h)
        h += dt.timedelta(hours=1)
    healthy = 0
    for h in hours:
        done = [(t, rid, ok) for rid, t, ok in runs if ok is not None and t <= h]
        if not done:
            continue
        t, _, ok = max(done)
        if ok and (h - t).total_seconds() <= 2 * cadence:
            healthy += 1
    return healthy, len(hours)


def test_uptime_matches_brute_force(spark):
    first = dt.datetime(2025, 12, 30, 1, tzinfo=dt.timezone.utc)
    last = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    raw = [(1, "2025-12-29T20:00:00+00:00", True), (2, "2025-12-30T03:00:00+00:00", True),
           (3, "2025-12-30T03:00:00+00:00", False), (4, "2025-12-30T05:00:00+00:00", True),
           (5, "2025-12-30T05:30:00+00:00", None), (6, "2025-12-31T02:00:00+00:00", True),
           (7, "2025-12-31T02:00:00+00:00", True), (8, "2026-01-02T00:00:00+00:00", False)]
    runs = _runs(spark, [("s", rid, "orders", t, ok) for rid, t, ok in raw])
    cat = _catalog(spark, [("s", "orders", 3600), ("s", "ads", 21600)])
    got = {r["pipeline"]: r["healthy_checkpoints"] for r in
           health.uptime_share(runs, cat, "2025-12-30T01:00:00Z", AS_OF).collect()}
    want, n = _brute_uptime([(rid, ts(t), ok) for rid, t, ok in raw], 3600, first, last)
    assert got == {"orders": want, "ads": 0} and n == 48


def test_outages_cover_gaps_and_open_end(spark):
    cat = _catalog(spark, [("s", "orders", 3600), ("s", "ads", 21600)])
    runs = _runs(spark, [("s", 1, "orders", "2025-07-01T01:00:00+00:00", True),
                         ("s", 2, "orders", "2025-07-01T05:00:00+00:00", False),
                         ("s", 3, "orders", "2025-12-31T23:00:00+00:00", True)])
    got = sorted((r["pipeline"], str(r["gap_start"]), str(r["gap_end"]), r["is_open"])
                 for r in health.outage_intervals(runs, cat, "2025-07-01T00:00:00Z", AS_OF).collect())
    assert got == [("ads", "2025-07-01 00:00:00", "2026-01-01 00:00:00", True),
                   ("orders", "2025-07-01 01:00:00", "2025-12-31 23:00:00", False)]
