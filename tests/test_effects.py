"""Event effects, price and volume, estimated weight and family breakdowns on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from portolan.operators import effects, reconcile
from portolan.plans import families, reports

ROWS = "file_year int, file_month int, TRDTYPE string, COUNTRY int, COMMODITY2 int, DISAGMOT int, VALUE long, SHIPWT long"


def test_event_effect_matches_numpy(spark):
    rng = np.random.default_rng(1)
    months = [p for p in range(2014 * 12, 2021 * 12 + 4) if p != 2016 * 12 + 3]  # one month has no input at all
    value = {p: int(1e6 + 500 * (p - 2014 * 12) + 1e4 * (p % 12) + rng.integers(0, 5_000)) for p in months}
    absent = 2020 * 12 + 6  # the pair reports nothing, another one does
    rows = [(p // 12, p % 12 + 1, "1", 4100, 1, 5, v, 0) for p, v in value.items() if p != absent]
    rows += [(p // 12, p % 12 + 1, "1", None, 1, None, None, 0) for p in months]
    got = effects.event_effect(spark.createDataFrame(rows, ROWS)).orderBy("file_year", "file_month").toPandas()
    value[absent] = 0
    known = [p for p in months if p < effects.EVENT_START]
    event = [p for p in months if effects.EVENT_START <= p <= effects.EVENT_END]

    def line(ps):
        return np.array([[1, p - 2014 * 12, *[p % 12 == m for m in range(1, 12)]] for p in ps], float)

    y = np.array([value[p] for p in known], float)
    weights = np.linalg.pinv(line(known)) @ y
    effect = np.array([value[p] for p in event]) - line(event) @ weights
    spread = math.sqrt(((y - line(known) @ weights) ** 2).sum() / (len(known) - 13))
    assert len(got) == 12 and (got.COUNTRY == 4100).all()  # the pair without value before the event is left out
    assert np.allclose(got.effect, effect, rtol=1e-6) and np.allclose(got.cum_effect, effect.cumsum(), rtol=1e-6)
    assert np.allclose(got.z, effect / spread, rtol=1e-6)


def test_price_index_chains_until_a_gap(spark):
    def year(y, prices, trade="1"):
        return [(y, 1, trade, 4100, c, 5, p * q, q) for c, (p, q) in enumerate(prices)]
    rows = year(2014, [(10, 5), (20, 2)]) + year(2015, [(20, 5), (40, 2), (7, 3)]) + year(2016, [(20, 50), (40, 1)])
    rows += year(2018, [(30, 5)]) + year(2019, [(30, 5)]) + year(2020, [(3, 5)], "2.0") + [(2014, 1, "1", 4100, 9, 5, 100, 0), (2014, 1, "X", 4100, 9, 5, 100, 1)]
    got = {(r.trade_type, r.file_year): r for r in effects.price_and_volume(spark.createDataFrame(rows, ROWS)).collect()}
    index = {k: r.price_index and round(r.price_index, 6) for k, r in got.items()}
    assert index == {(1, 2014): 100, (1, 2015): 200, (1, 2016): 200, (1, 2018): None, (1, 2019): None, (2, 2020): 100}
    assert got[1, 2016].value == 1_040 and got[1, 2016].real_value == pytest.approx(520) and got[1, 2018].real_value is None


def test_weight_is_estimated_near_then_far_then_not(spark):
    rows = [(2020, 1, "1", 4100, 1, 5, 100, 50), (2020, 2, "1", 4100, 1, 5, 10, 0),     # own country and year: half a unit per value
            (2021, 1, "1", 5200, 1, 5, 10, None), (2021, 1, "1", 5200, 2, 5, 8, 0),     # commodity alone; commodity never weighed
            (2021, 1, "1", 5200, None, 5, 4, 0), (2021, 1, "1", 5200, 1, None, -3, 7)]  # no commodity; weighed without value
    got = {(r.file_year, r.file_month, r.DISAGMOT): tuple(r)[4:] for r in effects.estimated_tonnage(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {(2020, 1, 5): (50, 0.0, 50.0, 0), (2020, 2, 5): (0, 5.0, 5.0, 0), (2021, 1, 5): (0, 5.0, 5.0, 12), (2021, 1, None): (7, 0.0, 7.0, 0)}


def test_breakdown_tables_add_up_to_their_families(spark, sf001):
    tables = families.publish_breakdown_tables(spark, sf001)
    key = ["family", "file_year", "file_month"]
    totals = tables.groupBy(*key).agg(F.sum("rows").alias("rows"), F.sum("value").alias("value"))
    assert spark_rows(totals) == spark_rows(reports.family_overlap_check(spark, sf001).select(*key, "rows", "value"))
    assert tables.filter("family = 1 and USASTATE is not null").count() > 0 == tables.filter("family > 1 and USASTATE is not null").count()
    assert tables.groupBy(*key, *families.BREAKDOWN).count().filter("count > 1").isEmpty()


def test_flows_agree_with_every_breakdown(spark):
    rng = np.random.default_rng(5)
    columns = "family int, file_year int, trade_type int, COUNTRY int, DEPE string, COMMODITY2 int, CANPROV string, MEXSTATE string, value long"
    flows = {(p, c, r): int(rng.integers(1, 9_000)) for p in ("01", "02") for c in (1, 2, 3) for r in ("PV1", "PV2") if (p, c) != ("01", 3)}
    rows = []
    for (p, c, r), v in flows.items():
        rows += [(1, 2020, 1, 4100, None, c, r, None, 2 * v), (2, 2020, 1, 4100, p, None, r, None, v), (3, 2020, 1, 4100, p, c, None, None, v)]
    rows += [(3, 2020, 1, 4100, "03", 1, None, None, 30), (3, 2021, 1, 4100, "03", 1, None, None, 40), (3, 2020, 1, 4100, None, 1, None, None, 50)]
    got = reconcile.reconcile_breakdowns(spark.createDataFrame(rows, columns)).toPandas()

    def total(at, of):
        return {k: sum(v for key, v in of.items() if at(key) == k) for k in {at(key) for key in of}}

    fitted = {(r.DEPE, r.COMMODITY2, r.region): r.value for r in got.itertuples() if r.DEPE in ("01", "02")}
    for at in (lambda k: k[:2], lambda k: (k[0], k[2])):
        assert total(at, fitted) == pytest.approx(total(at, flows), rel=1e-4)
    last = got[got.DEPE == "03"].set_index(["file_year", "region"]).value
    state = total(lambda k: k[2], flows)
    assert last[2020, "PV1"] == pytest.approx(30 * state["PV1"] / sum(state.values())) and last[last.index.get_level_values(0) == 2021].tolist() == [40]


def test_port_growth_splits_into_three_effects(spark):
    columns = "file_year int, file_month int, DEPE string, COMMODITY2 int, VALUE long"
    # All trade doubles from 100 to 200; commodity 1 grows threefold, commodity 2 falls to a half, a third one is new.
    rows = [(2019, 3, "A", 1, 60), (2020, 2, "B", 2, 40), (2020, 3, "A", 1, 90), (2020, 4, "B", 1, 90), (2021, 2, "B", 2, 15),
            (2021, 1, None, 2, 5), (2021, 1, "A", None, None), (2019, 2, "C", 1, 1_000), (2021, 3, "C", 1, 1_000)]
    got = {r.DEPE: tuple(r)[1:] for r in effects.port_growth(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"A": (60, 90, 60, 60, -90), "B": (40, 105, 40, -60, 85), None: (0, 5, 0, 0, 5)}
    assert all(a - b == overall + mix + own for b, a, overall, mix, own in got.values())
    late = effects.port_growth(spark.createDataFrame([(2021, 1, "A", 1, 5)], columns)).collect()
    assert [tuple(r) for r in late] == [("A", 0, 5, None, None, None)]


def test_implausible_values_match_numpy(spark):
    from portolan.operators.quality import implausible_unit_values
    rng = np.random.default_rng(9)
    rows, want = [], {}
    for commodity, n in ((1, 40), (2, 41), (3, 30)):  # the third has one price throughout but for one row
        weight = rng.integers(50, 500, n)
        value = np.rint(weight * (np.exp(rng.normal(2, 0.3, n)) if commodity < 3 else 4.0)).astype(int)
        value[0] *= 100  # a misplaced decimal point
        x = np.log(value / weight)
        spread = np.median(np.abs(x - np.median(x)))
        for i in range(n):
            rows.append((2020, 1 + i % 12, f"{commodity}_{i}", commodity, 5, int(value[i]), int(weight[i])))
            if spread > 1e-6 and abs(score := 0.6745 * (x[i] - np.median(x)) / spread) > 3.5:
                want[f"{commodity}_{i}"] = (score, weight[i] * np.exp(np.median(x)))
    rows += [(2020, 1, "no weight", 1, 5, 10**6, 0), (2020, 1, "no commodity", None, 5, 10**6, 1), (2020, 1, "alone", 4, 5, 10**6, 1)]
    table = spark.createDataFrame(rows, "file_year int, file_month int, INDEX string, COMMODITY2 int, DISAGMOT int, VALUE long, SHIPWT long")
    got = {r.INDEX: (r.score, r.typical_value) for r in implausible_unit_values(table).collect()}
    assert {"1_0", "2_0"} <= set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)
