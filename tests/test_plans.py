"""Physical plans prune columns, push filters to the scan and combine map-side."""

from sentiflow.plans import corpus, evaluation, feed, lexicon


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_the_columns_it_uses(spark, sf001):
    plan = physical(feed.clean_corpus(spark, sf001))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan


def test_run_filter_reaches_the_parquet_scan(spark, sf001):
    plan = physical(evaluation.preview_predictions(spark, sf001, run_id=13))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,13)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_word_counts_combine_before_the_shuffle(spark, sf001):
    plan = physical(corpus.word_frequency(spark, sf001))
    partial = plan.index("partial_count")
    exchange = plan.index("Exchange hashpartitioning(word")
    # The plan prints top-down, so the map-side partial count sits below the shuffle.
    assert exchange < partial


def test_word_list_index_is_broadcast_after_its_size_check(spark, sf001):
    plan = physical(lexicon.inflection_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _nodes(plan):
    """All physical plan nodes, looking through adaptive and query-stage wrappers."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _nodes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return [plan] + _nodes(plan.plan())
    out = [plan]
    children = plan.children()
    for i in range(children.size()):
        out.extend(_nodes(children.apply(i)))
    return out


def _rows_out(plan):
    """numOutputRows of the first node at or below ``plan`` that counts rows."""
    for node in _nodes(plan):
        metric = node.metrics().get("numOutputRows")
        if metric.isDefined():
            return metric.get().value()
    return None


def test_ranking_windows_without_partitioning_see_only_partition_sizes(spark, sf001):
    df = corpus.words_by_frequency(spark, sf001)
    words = df.count()
    df.collect()
    unpartitioned = [
        n for n in _nodes(df._jdf.queryExecution().executedPlan())
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    ]
    assert unpartitioned
    for node in unpartitioned:
        rows_in = _rows_out(node.child())
        assert rows_in is not None and rows_in <= 64 < words


def test_split_windows_without_partitioning_see_only_bucket_counts(spark, data_root):
    import os

    df = feed.train_test_split(spark, os.path.join(data_root, "sf0.1"))
    rows = df.count()
    df.collect()
    unpartitioned = [
        n for n in _nodes(df._jdf.queryExecution().executedPlan())
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    ]
    assert unpartitioned
    for node in unpartitioned:
        rows_in = _rows_out(node.child())
        assert rows_in is not None and rows_in <= 1 << 16 < rows


def test_file_order_windows_without_partitioning_see_only_chunk_counts(spark, data_root):
    import os

    df = corpus.limit_training_rows(spark, os.path.join(data_root, "sf0.1"))
    rows = df.count()
    df.collect()
    unpartitioned = [
        n for n in _nodes(df._jdf.queryExecution().executedPlan())
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    ]
    assert unpartitioned
    for node in unpartitioned:
        rows_in = _rows_out(node.child())
        assert rows_in is not None and rows_in * 100 < rows
