import numpy as np
import pytest

from ledgerloom.operators.percentiles import exact_percentiles


@pytest.mark.parametrize("in_memory_bound", [0, 10**9])
def test_exact_percentiles_match_brute_force(spark, in_memory_bound):
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.integers(-5_000_000_000, 9_000_000_000_000, 4000),  # wide range, negatives
        "tied": np.array([7] * 50 + [9] * 50),
        "one": np.array([42]),
        "two": np.array([1, 1 << 50]),
    }
    rows = [(g, int(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: (r["p50"], r["p95"]) for r in exact_percentiles(
        df, ["g"], "v", [0.5, 0.95], ["p50", "p95"], scale=1.0,
        max_in_memory_group=in_memory_bound).collect()}
    for g, vs in groups.items():
        want = np.percentile(vs.astype(np.float64), [50, 95], method="linear")
        assert got[g][0] == pytest.approx(want[0], rel=1e-12, abs=1e-6)
        assert got[g][1] == pytest.approx(want[1], rel=1e-12, abs=1e-6)
