"""Properties over generated feeds: chunked type-2 application equals one pass; one current row per key."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from row_comparison import rows_of_spark
from quarry.operators import scd
from quarry.sources.schemas import CUSTOMER_FEED

# Made-up customer versions: few keys, days and values so that ties and repeats are common.
row = st.tuples(
    st.sampled_from(["C1", "C2", "C3"]),
    st.integers(min_value=1, max_value=6),
    st.integers(min_value=0, max_value=2),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", None]),
)


def _feed(spark, rows):
    out = []
    for key, day, hour, city, phone in rows:
        values = dict.fromkeys(CUSTOMER_FEED.fieldNames())
        values.update(customer_id=key, city=city, phone=phone,
                      updated_at=dt.datetime(2026, 1, day, hour), created_at=dt.datetime(2026, 1, 1))
        out.append(tuple(values[c] for c in CUSTOMER_FEED.fieldNames()))
    return spark.createDataFrame(out, CUSTOMER_FEED)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), cut=st.integers(min_value=1, max_value=6))
def test_chunked_application_equals_one_pass(spark, rows, cut):
    spec = scd.CUSTOMER_DIMENSION
    feed = _feed(spark, rows)
    one_pass = scd.build_history(feed, spec)
    first = scd.build_history(feed.filter(F.to_date("updated_at") <= F.lit(dt.date(2026, 1, cut))), spec)
    has_first = first.limit(1).count() > 0
    chunked = scd.apply_batches(first, feed, spec) if has_first else scd.build_history(feed, spec)
    assert rows_of_spark(chunked.select(*spec.columns)) == rows_of_spark(one_pass.select(*spec.columns))
    current = one_pass.groupBy("customer_id").agg(F.count_if(F.col("is_current") == "Y").alias("n"))
    assert current.filter("n != 1").count() == 0
    replay = scd.apply_batches(one_pass, feed, spec)
    assert rows_of_spark(replay.select(*spec.columns)) == rows_of_spark(one_pass.select(*spec.columns))
