"""Property tests: rounding of ratios, fused check counts and dense keys on random rows."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.columns import as_decimal, percent, rounded_ratio
from quarry.operators.checks import Check, check_report
from quarry.operators.keys import dense_key

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

counts = st.tuples(st.integers(0, 10**9), st.integers(1, 10**6))
cents = st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6))


def half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SLOW
@given(st.lists(counts, min_size=1, max_size=200))
def test_percent_of_counts_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percent(as_decimal("n"), as_decimal("d"))).collect()]
    assert got == [half_up(Decimal(100 * n) / Decimal(d)) for n, d in pairs]


@SLOW
@given(st.lists(cents, min_size=1, max_size=200))
def test_money_ratio_rounds_half_away_from_zero(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), d) for c, d in pairs]
    df = spark.createDataFrame(rows, "money decimal(16,2), d long")
    got = [r[0] for r in df.select(rounded_ratio("money", as_decimal("d"))).collect()]
    expected = []
    for c, d in pairs:
        q = Decimal(abs(c)) / Decimal(100 * d)
        expected.append((1 if c >= 0 else -1) * half_up(q))
    assert got == expected


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.05"), 10)],
                               "money decimal(16,2), d long")
    got = [r[0] for r in df.select(rounded_ratio("money", as_decimal("d"))).collect()]
    assert got == [1.01, -1.01, 0.01]


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)),
                          st.one_of(st.none(), st.sampled_from(["d", "n", "x", "D"])),
                          st.one_of(st.none(), st.floats(-1, 2, allow_nan=False))), max_size=60)


@SLOW
@given(rows)
def test_fused_check_counts_equal_brute_force(spark, data):
    df = spark.createDataFrame(data, "k int, part string, p double")
    checks = [Check("m", "unique", "k"), Check("m", "not_null", "k"), Check("m", "not_null", "part"),
              Check("m", "accepted_values", "part", ("d", "n")), Check("m", "between", "p", (0, 1)),
              Check("m", "row_count", None, (1, 40))]
    got = {(r["check_name"], r["column_name"]): r["failures"] for r in check_report({"m": df}, checks).collect()}
    keys = Counter(k for k, _, _ in data if k is not None)
    expected = {
        ("unique", "k"): sum(1 for n in keys.values() if n > 1),
        ("not_null", "k"): sum(1 for k, _, _ in data if k is None),
        ("not_null", "part"): sum(1 for _, x, _ in data if x is None),
        ("accepted_values", "part"): sum(1 for _, x, _ in data if x is not None and x not in ("d", "n")),
        ("between", "p"): sum(1 for _, _, p in data if p is not None and not 0 <= p <= 1),
        ("row_count", "*"): int(not 1 <= len(data) <= 40),
    }
    assert got == expected


@SLOW
@given(st.integers(0, 300), st.integers(1, 9), st.integers(1, 5))
def test_dense_key_is_one_to_n_for_any_partitioning(spark, n, input_parts, key_parts):
    df = spark.range(n).withColumn("g", F.col("id") % 3).repartition(input_parts)
    unordered = [r["k"] for r in dense_key(df, "k").collect()]
    ordered = dense_key(df, "k", order_by=["g", "id"], partitions=key_parts).collect()
    assert sorted(unordered) == list(range(1, n + 1))
    expected = {row: i + 1 for i, row in enumerate(sorted((r["g"], r["id"]) for r in ordered))}
    assert all(expected[(r["g"], r["id"])] == r["k"] for r in ordered)
