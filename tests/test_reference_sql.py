"""Each query with reference SQL matches DuckDB running that SQL on the same tables."""

import math
import os

import duckdb
import pytest

from sentiflow.plans import corpus, evaluation, exports, feed, lexicon, training
from sentiflow.plans.reference_sql import reference_sql, reference_sql_queries

PLAN_MODULES = (feed, corpus, lexicon, evaluation, training, exports)
TABLES = (
    "raw_posts", "train_lines", "test_lines", "word_list", "word_pairs",
    "predictions", "score_lines", "run_settings",
)


def _plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise AssertionError(f"no plan function for {name}")


def _duck(data_dir):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, round(value, 9))
    if isinstance(value, bool):
        return (3, int(value))
    if isinstance(value, int):
        return (2, float(value))
    return (4, str(value))


def _rows(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def _same(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows)
    for a, b in zip(spark_rows, duck_rows):
        for (ka, va), (kb, vb) in zip(a, b):
            assert ka == kb, (a, b)
            if isinstance(va, float):
                assert math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert va == vb, (a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_queries())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = _plan(name)(spark, data_dir)
    con = _duck(data_dir)
    result = con.execute(reference_sql(name))
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    assert df.columns == duck_cols
    _same(_rows(df.collect()), _rows(duck_rows))
