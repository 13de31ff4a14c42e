"""Feed profiles: arrival lag by creation day."""

import datetime as dt

from sentiflow.operators import cleaning
from sentiflow.plans import feed
from sentiflow.sources.tables import RAW_POSTS


def test_arrival_lag_ignores_session_time_zone(spark, sf0001):
    base = sorted(feed.arrival_lag(spark, sf0001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(feed.arrival_lag(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert base == other and len(base) > 0


def test_arrival_lag_counts_only_readable_creation_times(spark):
    # Made-up feed lines: two readable creation times on one day (one of them
    # late), an hour of 24, an unknown month, Feb 30 and a line with no field.
    utc = dt.timezone.utc
    rows = [
        ("f", 1, dt.datetime(2024, 3, 2, 14, 5, 41, tzinfo=utc), '"0","1","Sat Mar 02 14:05:11 UTC 2024","q","u","a"'),
        ("f", 2, dt.datetime(2024, 3, 2, 20, 0, 0, tzinfo=utc), '"4","2","Sat Mar 02 18:00:00 UTC 2024","q","u","b"'),
        ("f", 3, dt.datetime(2024, 3, 3, 0, 0, 0, tzinfo=utc), '"4","3","Sat Mar 02 24:00:00 UTC 2024","q","u","c"'),
        ("f", 4, dt.datetime(2024, 3, 3, 0, 0, 0, tzinfo=utc), '"4","4","Sat Foo 02 10:00:00 UTC 2024","q","u","d"'),
        ("f", 5, dt.datetime(2024, 3, 3, 0, 0, 0, tzinfo=utc), '"4","5","Fri Feb 30 10:00:00 UTC 2024","q","u","e"'),
        ("f", 6, dt.datetime(2024, 3, 3, 0, 0, 0, tzinfo=utc), '"4","6"'),
    ]
    posts = spark.createDataFrame(rows, RAW_POSTS)
    out = cleaning.arrival_lag(posts).collect()
    assert len(out) == 1
    row = out[0]
    assert row.created_date == dt.date(2024, 3, 2)
    assert (row.lines, row.late) == (2, 1)
    assert row.max_lag_seconds == 7200.0 and row.mean_lag_seconds == (30.0 + 7200.0) / 2
