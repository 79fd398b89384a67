"""Property checks over generated small tables (made-up rows for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.splits import hash_split_is_train
from blotter.operators import cleaning, summaries, temporal

TYPES = st.sampled_from(["THEFT", "ASSAULT", "NON - CRIMINAL", "CRIM SEXUAL ASSAULT", "theft", " THEFT"])
TEXTS = st.sampled_from(["01/02/2020 12:00:00 AM", "07/04/2019 03:15:00 PM", "1/2/2020 3:04:05 PM", "", "bad"])
ROWS = st.lists(st.tuples(TYPES, st.one_of(st.none(), st.booleans()), st.booleans(), TEXTS), min_size=1, max_size=40)
SCHEMA = "primary_type string, arrest boolean, domestic boolean, date_text string"
def _sorted(rows):
    return sorted(rows, key=repr)


SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_counts_sum_to_input_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    one = summaries.rate_by_volume(df.coalesce(1)).collect()
    many = summaries.rate_by_volume(df.repartition(parts)).collect()
    assert _sorted(one) == _sorted(many)
    assert sum(r.n for r in one) == len(rows)
    matrix = temporal.period_matrix(df).collect()
    assert sum(sum(v for k, v in r.asDict().items() if k != "primary_type") for r in matrix) == \
        sum(1 for r in rows if r[2])


@SLOW
@given(rows=ROWS)
def test_recode_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.recode_values(df)
    assert _sorted(cleaning.recode_values(once).collect()) == _sorted(once.collect())


@SLOW
@given(ids=st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=50, unique=True))
def test_split_sides_are_disjoint_and_complete(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    sides = df.select("id", hash_split_is_train(F.col("id")).alias("t"))
    train = {r.id for r in sides.where("t").collect()}
    test = {r.id for r in sides.where("NOT t").collect()}
    assert train.isdisjoint(test) and train | test == set(ids)
