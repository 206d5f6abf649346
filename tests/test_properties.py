"""Property tests: operators agree with brute force on generated rows and do not depend
on how the input is partitioned."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, getcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.functions.decimals import exact_mean, reciprocal
from ratebook.operators.nearest import nearest_dates
from ratebook.operators.ordering import mark_first

getcontext().prec = 80
BASE = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
E18 = Decimal(1).scaleb(-18)

days = st.integers(min_value=0, max_value=60)
pairs = st.sampled_from([(1, 2), (2, 1), (3, 4)])


@SETTINGS
@given(quotes=st.lists(st.tuples(pairs, days, st.one_of(st.none(), st.integers(1, 999))),
                       max_size=25),
       probes=st.lists(st.tuples(pairs, days), min_size=1, max_size=25))
def test_nearest_dates_equals_brute_force(spark, quotes, probes):
    table = {}
    for (s, t), d, r in quotes:
        table[(s, t, d)] = r if (s, t, d) not in table else max(
            [x for x in (table[(s, t, d)], r) if x is not None], default=None)
    qdf = spark.createDataFrame(
        [(s, t, BASE + dt.timedelta(d), r) for (s, t, d), r in table.items()],
        "s int, t int, d date, rate int")
    pdf = spark.createDataFrame([(s, t, BASE + dt.timedelta(d)) for (s, t), d in probes],
                                "s int, t int, d date")
    got = {(r.s, r.t, r.d): (r.match_date, r.rate)
           for r in nearest_dates(pdf, qdf, ["s", "t"], "d", ["rate"]).collect()}
    assert len(got) == len({(s, t, d) for (s, t), d in probes})
    for (s, t), d in probes:
        cands = [(abs(qd - d), qd) for (qs, qt, qd) in table if (qs, qt) == (s, t)]
        if not cands:
            assert got[(s, t, BASE + dt.timedelta(d))] == (None, None)
            continue
        best = min(cands)[1]
        assert got[(s, t, BASE + dt.timedelta(d))] == (BASE + dt.timedelta(best),
                                                      table[(s, t, best)])


rates = st.decimals(min_value=Decimal("0.000001"), max_value=Decimal("99999"), places=6,
                    allow_nan=False, allow_infinity=False)


@SETTINGS
@given(values=st.lists(rates, min_size=1, max_size=30))
def test_reciprocal_and_mean_are_exact(spark, values):
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(values)],
                               "g int, r decimal(27,18)")
    for row in df.select("r", reciprocal(F.col("r")).alias("inv")).collect():
        assert row.inv == (Decimal(1) / row.r).quantize(E18, ROUND_HALF_UP)
    means = df.groupBy("g").agg(exact_mean(F.sum(F.col("r").cast("decimal(38,18)")),
                                           F.count("r")).alias("m")).collect()
    for row in means:
        group = [v for i, v in enumerate(values) if i % 3 == row.g]
        assert row.m == (sum(group) / len(group)).quantize(E18, ROUND_HALF_UP)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(1, 3)),
                               st.one_of(st.none(), days), st.integers(1, 4)),
                     min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_mark_first_picks_one_minimum_per_group_whatever_the_partitioning(spark, rows, parts):
    import tempfile
    df = spark.createDataFrame([(u, g, BASE + dt.timedelta(d) if d is not None else None, v)
                                for u, g, d, v in rows], "u int, g int, d date, v int")
    # Row ids need a deterministic scan, so the partitioned rows are written out first.
    path = tempfile.mkdtemp(prefix="ratebook-prop-") + "/rows"
    df.repartition(parts).write.parquet(path)
    marked = mark_first(spark.read.parquet(path), ["u", "g"], ["d", "v"], "first").collect()
    firsts = [r for r in marked if r.first]
    groups = {(u, g) for u, g, _, _ in rows}
    assert len(firsts) == len(groups) and len(marked) == len(rows)

    def order(r):
        return (r.d is None, r.d or BASE, r.v)

    for r in firsts:
        members = [m for m in marked if (m.u, m.g) == (r.u, r.g)]
        assert order(r) == min(order(m) for m in members)


keys = st.one_of(st.none(), st.integers(0, 4))


@SETTINGS
@given(left=st.lists(st.tuples(keys, keys), max_size=25),
       right=st.lists(st.tuples(keys, keys), max_size=25))
def test_join_sizes_equal_brute_force(spark, left, right):
    from ratebook.operators.join_size import Candidate, join_sizes, join_sizes_by_probe
    lt = spark.createDataFrame(left, "a int, b int")
    rt = spark.createDataFrame(right, "x int, y int")
    cands = [Candidate(1, "l", ("a",), "r", ("x",)), Candidate(2, "l", ("b", "a"), "r", ("x", "y")),
             Candidate(3, "l", ("a", "b"), "r", ("y", "x"))]

    def brute(cols_l, cols_r):
        return sum(1 for lrow in left for rrow in right
                   if all(lrow[i] is not None and lrow[i] == rrow[j]
                          for i, j in zip(cols_l, cols_r)))

    expected = {1: brute([0], [0]), 2: brute([1, 0], [0, 1]), 3: brute([0, 1], [1, 0])}
    for plan in (join_sizes, join_sizes_by_probe):
        got = {r.candidate: (r.matching_count, r.percentage)
               for r in plan(spark, {"l": lt, "r": rt}, cands).collect()}
        for c, n in expected.items():
            assert got[c][0] == n
            assert got[c][1] == (n / len(left) * 100.0 if left else None)
