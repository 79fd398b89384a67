"""Near repeats and hot-spot regions against brute force; all incidents are made up for the test."""

import datetime as dt
import random

from blotter.operators import hot_spots, near_repeats
from blotter.operators.components import components
from blotter.plans import reports

from .oracle import assert_same

RAW = "id bigint, primary_type string, date_text string, x_coordinate int, y_coordinate int, district int"
rng = random.Random(11)


def incident(i, category, hours, x, y, district=1):
    return i, category, (dt.datetime(2020, 1, 1) + dt.timedelta(hours=hours)).strftime("%m/%d/%Y %I:%M:%S %p"), x, y, district


def near_repeats_by_hand(rows):
    areas = {}
    for _, _, _, x, y, d in rows:
        areas.setdefault((x, y), set()).add(d)
    seen = {(i, c, dt.datetime.strptime(t, "%m/%d/%Y %I:%M:%S %p"), x, y) for i, c, t, x, y, _ in rows
            if None not in (c, x, y) and t != "unknown" and len(areas[x, y] - {None}) < 2}
    found = {}
    for i, c, t, x, y in seen:
        repeat = any(c == d and i != j and s < t <= s + dt.timedelta(days=14) and (x - v) ** 2 + (y - w) ** 2 <= 10**6
                     for j, d, s, v, w in seen)
        n, k = found.get(c, (0, 0))
        found[c] = n + 1, k + repeat
    return found


def test_near_repeats_equal_all_pairs(spark):
    rows = [incident(rng.randrange(400), rng.choice("AB"), rng.randrange(2500), rng.randrange(-4000, 4000), rng.randrange(4000))
            for _ in range(600)]
    rows += [incident(1, "EDGE", 0, 0, 0), incident(2, "EDGE", 336, 600, 800), incident(3, "EDGE", 672 + 1, 600, 800),
             incident(4, "SAME", 5, 0, 0), incident(4, "SAME", 9, 0, 0), incident(5, "SAME", 9, 0, 0), incident(4, "SAME", 20, 5, 5),
             incident(6, "FAR", 0, 0, 0), incident(7, "FAR", 1, 601, 800), incident(8, "EDGE", 1, 9, 9, 1), incident(9, "EDGE", 2, 9, 9, 2),
             incident(10, None, 1, 1, 1), (11, "EDGE", "unknown", 0, 0, 1), incident(12, "EDGE", 3, None, 0)]
    # a busy address: thousands of incidents, most of them at one time
    busy = [incident(1000 + i, "BUSY", 0 if i % 2 else i % 300, 700, 700) for i in range(1500)]
    rows += busy + busy[:50]
    df = spark.createDataFrame(rows, RAW)
    got = {r.primary_type: (r.n_incidents, r.n_repeats)
           for r in near_repeats.near_repeat_rates(near_repeats.located_incidents(df)).collect()}
    assert got == near_repeats_by_hand(rows)
    assert got["EDGE"] == (3, 1) and got["FAR"] == (2, 0) and got["SAME"][1] == 2


def test_busy_points_are_looked_up_by_four_incidents_at_most(spark):
    rows = [("A", 0, i, 10 * i, 3, 3) for i in range(50)] + [("A", 7, 1, 9, 5, 5)]
    df = spark.createDataFrame(rows, "primary_type string, bin bigint, id bigint, t bigint, x bigint, y bigint")
    found = sorted((r.x, r.bin, r.other, r.before) for r in near_repeats._outermost(df, ["x", "y"]).collect())
    assert found == [(3, 0, 0, 0), (3, 0, 1, 10), (3, 1, 48, 480), (3, 1, 49, 490), (5, 7, 1, 9), (5, 8, 1, 9)]


def test_near_repeats_over_the_edges_of_cells_and_periods(spark):
    rows = [incident(i, "A", rng.randrange(24 * 90), rng.choice((-8001, 0, 8001)) + rng.randrange(-1100, 1100), rng.randrange(-1100, 1100))
            for i in range(700)]
    got = near_repeats.near_repeat_rates(near_repeats.located_incidents(spark.createDataFrame(rows, RAW))).collect()
    assert {r.primary_type: (r.n_incidents, r.n_repeats) for r in got} == near_repeats_by_hand(rows)


def test_near_repeats_match_reference_sql(spark, sf_small):
    assert_same(reports.near_repeat_rates(spark, sf_small), near_repeats.NEAR_REPEAT_RATES_SQL, sf_small)


def test_regions_join_all_touching_dense_cells(spark):
    cells = {(rng.randrange(30), rng.randrange(-30, 0)): rng.randint(1, 9) for _ in range(500)}
    rows = [(s, (lat, lon), n) for s in ("all", "domestic") for (lat, lon), n in cells.items()]
    df = spark.createDataFrame(rows, "subset string, cell struct<cell_lat:bigint,cell_lon:bigint>, n bigint")
    ordered = sorted(cells.values())
    at = 0.75 * (len(ordered) - 1)
    least = ordered[int(at)] + (at % 1) * (ordered[min(int(at) + 1, len(ordered) - 1)] - ordered[int(at)])
    left, want = {c for c, n in cells.items() if n >= least}, set()
    while left:
        region, edge = set(), [left.pop()]
        while edge:
            lat, lon = edge.pop()
            region.add((lat, lon))
            near = {c for c in left if abs(c[0] - lat) <= 1 and abs(c[1] - lon) <= 1}
            left -= near
            edge += near
        counts = [cells[c] for c in region]
        want.add((*min(region), len(region), sum(counts), max(counts)))
    got = hot_spots.hot_spot_regions(df).collect()
    assert {tuple(r)[1:] for r in got if r.subset == "all"} == want == {tuple(r)[1:] for r in got if r.subset == "domestic"}
    assert hot_spots.hot_spot_regions(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 30), (41, 40)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 41: 40}
