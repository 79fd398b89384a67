"""The exploratory analysis job: every report of the cleaned table in one run.

The cleaned table is written once, so the raw export is cleaned a single
time.  It is then counted in two tables, by kind of place and by what all other
count reports tell apart.  Every count report reads these, whose size is
bounded by the number of categories, districts, years and hours; only the two
map reports scan the cleaned rows again.  Reports that feed others (category
counts, yearly counts, quartile bands) are stored first and reused.  The job
returns one row per stored report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.timeparse import parse_export_date_lenient, parse_export_time
from blotter.operators import density, quantiles, summaries, temporal


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incident_counts(clean: DataFrame) -> DataFrame:
    """Incidents (``n_rows``) per category, district, year, arrest and domestic flag, month and hour.

    ``date_text`` is one of the texts that the incidents counted together
    have: all of them give the same month and hour, or none.
    """
    date = F.col("date_text")
    return clean.groupBy("primary_type", "district", "year", "arrest", "domestic", F.month(parse_export_date_lenient(date)).alias("month"),
                         F.hour(parse_export_time(date)).alias("hour")).agg(
        F.min(date).alias("date_text"), F.count(F.lit(1)).alias("n_rows")).drop("month", "hour")


def exploratory_report(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean`` and all its reports under ``out_dir``; return (report, n_rows, path)."""
    return stored_table_report(spark, _store(spark, clean, f"{out_dir}/cleaned"), out_dir)


def stored_table_report(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write all reports of a cleaned table that is stored already under ``out_dir``; return (report, n_rows, path)."""
    counts = _store(spark, incident_counts(clean), f"{out_dir}/counts/incidents")
    by_place = clean.groupBy("location_description", "domestic").agg(F.count(F.lit(1)).alias("n_rows"))
    by_place = _store(spark, by_place, f"{out_dir}/counts/places")
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = _store(spark, df, f"{out_dir}/reports/{name}")
        return stored[name]

    by_type = keep("rate_by_volume", summaries.rate_by_volume(counts, weight="n_rows"))
    keep("preview_rows", summaries.preview_rows(by_type, 20))
    keep("rate_by_key", summaries.rate_by_key(counts, weight="n_rows"))
    keep("frequency", summaries.frequency(by_place, weight="n_rows"))
    keep("subset_frequency", summaries.subset_frequency(by_place, weight="n_rows"))
    places = quantiles.subset_counts(by_place, weight="n_rows")
    thresholds = keep("exact_quantile", quantiles.exact_quantile(places))
    keep("frequent_places", quantiles.at_or_above_threshold(places, thresholds))
    cuts = keep("approx_quartiles", quantiles.approx_quartiles(by_type))
    bands = keep("label_quartiles", quantiles.label_quartiles(by_type, cuts))
    yearly = keep("yearly_counts", summaries.yearly_counts(counts, weight="n_rows"))
    keep("band_yearly_counts", quantiles.band_yearly_counts(yearly, bands))
    curves = keep("year_density", density.year_density(yearly))
    keep("band_year_density", density.band_year_density(curves, bands))
    keep("weighted_year_density", density.weighted_year_density(yearly))
    keep("monthly_counts", temporal.monthly_counts(counts, weight="n_rows"))
    keep("dense_months", temporal.dense_months(counts, weight="n_rows"))
    keep("month_profile", temporal.month_profile(counts, weight="n_rows"))
    keep("period_counts", temporal.period_counts(counts, weight="n_rows"))
    matrix = keep("period_matrix", temporal.period_matrix(counts, weight="n_rows"))
    keep("period_shares", temporal.period_shares(matrix))
    keep("geo_centre", density.geo_centre(clean))
    keep("geo_heat_grid", density.geo_heat_grid(clean))
    rows = [(name, df.count(), f"{out_dir}/reports/{name}") for name, df in stored.items()]
    return spark.createDataFrame(rows, "report string, n_rows bigint, path string")
