"""A rerun replaces a job's own output; one that stops part way does not."""

import pytest

from sentiflow.plans import exports
from sentiflow.sources import sinks, versions


def test_reruns_replace_the_jobs_own_output(spark, sf0001, monkeypatch):
    job = "prepare_corpus"
    exports.prepare_corpus(spark, sf0001, seed=1)
    first = exports.latest_output(spark, sf0001, job)
    table = exports.prepare_corpus(spark, sf0001, seed=2)
    second = exports.latest_output(spark, sf0001, job)
    assert first != second
    lines = [r.value for r in spark.read.text(f"{second}/train").collect()]
    assert sorted(lines) == sorted(r.line for r in table.where("split = 'train'").collect())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "unwritable", stop)
    with pytest.raises(RuntimeError):
        exports.prepare_corpus(spark, sf0001, seed=3)
    assert exports.latest_output(spark, sf0001, job) == second
    with pytest.raises(RuntimeError):
        exports.sink_labeled_tuples(spark, sf0001)


def test_nothing_is_latest_before_the_first_version(spark, scratch):
    assert versions.latest(spark, scratch) is None
    for name in ("one", "two"):
        path = versions.publish(spark, scratch, lambda to, name=name: spark.createDataFrame([(name,)], "v string").write.parquet(to))
        assert versions.latest(spark, scratch) == path and spark.read.parquet(path).first().v == name
