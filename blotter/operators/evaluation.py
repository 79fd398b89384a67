"""Area under the ROC curve per model run, exact and binned, and its mean.

Scores are first reduced to class counts per distinct score (or per score
bin) with a map-side-combined aggregate; a running sum over each run's
sorted distinct scores, computed over range partitions so that one large run
never sorts in a single task, then gives the negatives ranked below every
score, and the AUC follows from the Mann-Whitney pair count with ties
counted half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import presets
from blotter.operators import ranking


def _class_counts(scored: DataFrame, run: str, label: str) -> DataFrame:
    has = F.col("score").isNotNull()
    return scored.groupBy(run).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has).alias("n_scored"),
        F.count_if(has & (F.col(label) == 1)).alias("n_pos"),
        F.count_if(has & (F.col(label) == 0)).alias("n_neg"))


def _pair_wins(scored: DataFrame, run: str, label: str, key: Column) -> DataFrame:
    by_key = (scored.where(F.col("score").isNotNull())
              .groupBy(F.col(run), key.alias("_k"))
              .agg(F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q")))
    below = ranking.running_sum_before(by_key, [run], [F.col("_k")], F.col("_q"), "_below")
    wins = F.col("_p") * (F.col("_below") + F.col("_q") / 2.0)
    return below.select(run, wins.alias("_w")).groupBy(run).agg(F.sum("_w").alias("_wins"))


def _auc() -> Column:
    return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                  F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))


def roc_auc(scores: DataFrame, run: str = "run_id", label: str = "label", score: str = "score") -> DataFrame:
    """Exact, tie-aware AUC per run with its class counts; null scores are left out."""
    scored = scores.select(run, label, F.col(score).cast("double").alias("score"))
    counts = _class_counts(scored, run, label)
    wins = _pair_wins(scored, run, label, F.col("score"))
    joined = counts.join(wins, run, "left")
    return joined.select(run, "n_rows", "n_scored", "n_pos", "n_neg", _auc().alias("auc"))


def roc_auc_binned(scores: DataFrame, cuts: int = presets.AUC_CUTS, run: str = "run_id",
                   label: str = "label", score: str = "score") -> DataFrame:
    """AUC per run from at most ``cuts`` score thresholds.

    The thresholds are quantiles of the negatives' scores.  Each threshold
    value has a bin of its own, so a bin between two thresholds holds few
    negatives however the scores are spread.  Pairs inside one bin count as
    ties, so the work after the first aggregate is bounded by the thresholds.
    """
    scored = scores.select(run, label, F.col(score).cast("double").alias("score"))
    counts = _class_counts(scored, run, label)
    shares = [i / cuts for i in range(1, cuts + 1)]
    bounds = scored.groupBy(run).agg(F.array_distinct(F.percentile_approx(
        F.when(F.col(label) == 0, F.col("score")), shares, 100 * cuts)).alias("_cuts"))
    bin_index = (F.size(F.filter("_cuts", lambda cut: cut < F.col("score")))
                 + F.size(F.filter("_cuts", lambda cut: cut <= F.col("score"))))
    wins = _pair_wins(scored.join(bounds, run), run, label, bin_index)
    joined = counts.join(wins, run, "left")
    return joined.select(run, "n_pos", "n_neg", _auc().alias("auc_approx"))


def best_cutoffs(scores: DataFrame, run: str = "run_id", label: str = "label", score: str = "score", default: float = 0.5) -> DataFrame:
    """Per run: the score from which flagging gives the greatest F1, with its precision and recall.

    ``f1_default`` is the F1 when scores above ``default`` are flagged.  Ties go
    to the greatest cut-off.  Null and NaN scores are left out; a run without
    a positive row has nulls only.
    """
    value = F.col(score).cast("double")
    scored = scores.where(value.isNotNull() & ~F.isnan(value)).groupBy(run, value.alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p"))
    totals = scored.groupBy(run).agg(F.sum("_p").alias("_pos"), F.sum(F.when(F.col("_k") > default, F.col("_n"))).alias("_dn"),
                                     F.sum(F.when(F.col("_k") > default, F.col("_p"))).alias("_dp"))
    above = scored
    for count, out in (("_n", "_above_n"), ("_p", "_above_p")):
        above = ranking.running_sum_before(above, [run], [F.col("_k").desc()], F.col(count), out)
    joined = above.join(totals.where("_pos > 0"), run).select(
        run, "_k", "_pos", (F.col("_above_n") + F.col("_n")).alias("_flagged"), (F.col("_above_p") + F.col("_p")).alias("_hits"))
    # F1 is 2 hits / (flagged + positives); as a decimal it tells any two fractions of counts apart.
    half_f1 = F.col("_hits").cast("decimal(18,0)") / (F.col("_flagged") + F.col("_pos")).cast("decimal(18,0)")
    best = joined.groupBy(run).agg(F.max(F.struct(half_f1.alias("f"), "_k", "_flagged", "_hits")).alias("b"))
    flagged, hits, pos = F.col("b._flagged"), F.col("b._hits"), F.col("_pos")
    rates = best.join(totals, run).select(
        run, F.col("b._k").alias("cutoff"), flagged.alias("n_flagged"), (hits / flagged).alias("precision"), (hits / pos).alias("recall"),
        (2 * hits / (flagged + pos)).alias("f1"), (2 * F.coalesce("_dp", F.lit(0)) / (F.coalesce("_dn", F.lit(0)) + pos)).alias("f1_default"))
    return scores.select(run).distinct().join(rates, run, "left")


def mean_auc(aucs: DataFrame, column: str = "auc") -> DataFrame:
    """Unweighted mean of the non-null AUCs, with the run counts behind it."""
    return aucs.agg(F.count(F.lit(1)).alias("n_runs"), F.count(column).alias("n_used"),
                    F.avg(column).alias("mean_auc"))


# Reference SQL by the pair definition: every positive-negative pair of a
# run, a win when the positive scores higher, half a win on a tie.
ROC_AUC_SQL = """
WITH s AS (SELECT run_id, label, score FROM holdout_scores),
c AS (SELECT run_id, count(*) AS n_rows, count(score) AS n_scored,
             CAST(count_if(score IS NOT NULL AND label = 1) AS BIGINT) AS n_pos,
             CAST(count_if(score IS NOT NULL AND label = 0) AS BIGINT) AS n_neg FROM s GROUP BY run_id),
w AS (SELECT p.run_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
      FROM s p JOIN s n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
      WHERE p.score IS NOT NULL AND n.score IS NOT NULL GROUP BY p.run_id)
SELECT c.run_id, c.n_rows, c.n_scored, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.wins / (c.n_pos * c.n_neg) END AS auc
FROM c LEFT JOIN w USING (run_id)
"""

BEST_CUTOFFS_SQL = """
WITH s AS (SELECT run_id, score, label FROM holdout_scores WHERE score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT run_id, count_if(label = 1) AS pos, count_if(label = 1 AND score > 0.5) AS dp, count_if(score > 0.5) AS dn
      FROM s GROUP BY 1 HAVING count_if(label = 1) > 0),
c AS (SELECT c.run_id, c.score AS cutoff, count(*) AS flagged, count_if(s.label = 1) AS hits
      FROM (SELECT DISTINCT run_id, score FROM s) c JOIN s ON s.run_id = c.run_id AND s.score >= c.score GROUP BY 1, 2),
b AS (SELECT * FROM c JOIN p USING (run_id) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY hits / (flagged + pos) DESC, cutoff DESC) = 1)
SELECT r.run_id, cutoff, flagged AS n_flagged, hits / flagged AS precision, hits / pos AS recall, 2 * hits / (flagged + pos) AS f1,
       2 * dp / (dn + pos) AS f1_default
FROM (SELECT DISTINCT run_id FROM holdout_scores) r LEFT JOIN b USING (run_id)
"""

MEAN_AUC_SQL = f"""
SELECT count(*) AS n_runs, count(auc) AS n_used, avg(auc) AS mean_auc FROM ({ROC_AUC_SQL})
"""
