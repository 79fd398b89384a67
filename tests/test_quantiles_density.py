import pytest
from pyspark.sql import functions as F

from blotter.operators import density, evaluation, quantiles
from blotter.plans import reports

from .oracle import assert_same

CASES = [
    ("exact_quantile", quantiles.EXACT_QUANTILE_SQL),
    ("frequent_places", quantiles.FREQUENT_PLACES_SQL),
    ("approx_quartiles", quantiles.APPROX_QUARTILES_SQL),
    ("label_quartiles", quantiles.LABEL_QUARTILES_SQL),
    ("filter_band", quantiles.FILTER_BAND_SQL),
    ("band_yearly_counts", quantiles.BAND_YEARLY_COUNTS_SQL),
    ("year_density", density.YEAR_DENSITY_SQL),
    ("weighted_year_density", density.WEIGHTED_YEAR_DENSITY_SQL),
    ("band_year_density", density.BAND_YEAR_DENSITY_SQL),
    ("geo_centre", density.GEO_CENTRE_SQL),
    ("geo_heat_grid", density.GEO_HEAT_GRID_SQL),
    ("roc_auc", evaluation.ROC_AUC_SQL),
    ("mean_auc", evaluation.MEAN_AUC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(reports, name)(spark, sf_mid), sql, sf_mid)


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = {r.run_id: r for r in reports.roc_auc(spark, sf_mid).collect()}
    binned = reports.roc_auc_binned(spark, sf_mid).collect()
    assert {r.run_id for r in binned} == set(exact)
    for r in binned:
        e = exact[r.run_id]
        assert (r.n_pos, r.n_neg) == (e.n_pos, e.n_neg)
        assert (r.auc_approx is None) == (e.auc is None)
        if e.auc is not None:
            assert abs(r.auc_approx - e.auc) <= 0.01


def test_tied_scores(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (1, 0.4, 0), (1, 0.4, 1), (1, 0.8, 1), (2, 0.3, 0), (2, None, 1)],
                               "run_id bigint, score double, label int")
    got = {r.run_id: r for r in evaluation.roc_auc(df).collect()}
    assert got[1].auc == 0.875
    assert got[2].auc is None and got[2].n_rows == 2 and got[2].n_scored == 1
    m = evaluation.mean_auc(evaluation.roc_auc(df)).first()
    assert (m.n_runs, m.n_used, m.mean_auc) == (2, 1, 0.875)


def test_quartiles_small(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "primary_type string, n bigint")
    q = quantiles.approx_quartiles(counts).first()
    assert (q.q1, q.q2, q.q3) == (1, 2, 3)
    p = quantiles.exact_quantile(counts.withColumn("subset", F.lit("all")), 0.75, ("all", "domestic")).collect()
    got = {r.subset: (r.n_places, r.p75) for r in p}
    assert got == {"all": (4, 3.25), "domestic": (0, None)}


def test_equal_counts_share_bottom_band(spark):
    counts = spark.createDataFrame([(k, 5) for k in "abcd"], "primary_type string, n bigint")
    labelled = quantiles.label_quartiles(counts, quantiles.approx_quartiles(counts)).collect()
    assert {r.band for r in labelled} == {"Bottom Quartile"}


def test_density_ignores_counts_and_integrates_to_one(spark):
    yearly = spark.createDataFrame([(y, "A", 1) for y in (2015, 2016, 2019)] + [(y, "B", 50 * (y - 2014)) for y in (2015, 2016, 2019)]
                                   + [(2020, "C", 3)], "year int, primary_type string, n bigint")
    rows = density.year_density(yearly).collect()
    curves = {}
    for r in rows:
        curves.setdefault(r.primary_type, {})[r.step] = (r.x, r.density)
    assert set(curves) == {"A", "B"} and curves["A"] == curves["B"]
    xs = [curves["A"][k] for k in range(200)]
    area = sum((xs[i + 1][0] - xs[i][0]) * (xs[i + 1][1] + xs[i][1]) / 2 for i in range(199))
    assert abs(area - 1) < 0.01
    weighted = {r.primary_type for r in density.weighted_year_density(yearly).collect()}
    assert weighted == {"A", "B"}
