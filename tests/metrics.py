"""Helpers for reading scan and shuffle metrics from a query's executed plan."""


def walk_plan(node):
    """Yield a plan node and all its descendants, including those inside adaptive query execution (AQE) stages."""
    yield node
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif class_name.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from walk_plan(child)


def get_executed_nodes(df):
    """Execute a DataFrame and return the nodes of its final plan. The DataFrame must not have been executed before."""
    df._jdf.collectAsList()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def get_metric(node, name):
    return node.metrics().apply(name).value()


def is_table_scan(node, table=""):
    is_scan = node.getClass().getSimpleName() == "FileSourceScanExec"
    return is_scan and table in node.relation().location().rootPaths().toString()


def count_scanned_rows(df, table=""):
    """Count the rows read by a table's scans after row group and page skipping."""
    return sum(
        get_metric(node, "numOutputRows")
        for node in get_executed_nodes(df)
        if is_table_scan(node, table)
    )


def count_shuffled_rows(df):
    return sum(
        get_metric(node, "shuffleRecordsWritten")
        for node in get_executed_nodes(df)
        if node.nodeName() == "Exchange"
    )


def count_first_shuffle_rows(df, table):
    """Count the rows written by the first shuffle downstream of a table's scan."""
    exchanges = [
        node for node in get_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    *_, first_exchange = (
        node
        for node in exchanges
        if any(is_table_scan(descendant, table) for descendant in walk_plan(node))
    )
    return get_metric(first_exchange, "shuffleRecordsWritten")


def collect_stage_metrics(spark, action):
    """Call `action` and return the aggregate metrics of each stage it triggered, newest first."""
    sc = spark.sparkContext

    def get_stage_iterator():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        any_status = sc._jvm.java.util.ArrayList()
        return (
            sc._jsc.sc()
            .statusStore()
            .stageList(any_status, False, False, no_quantiles, any_status)
            .iterator()
        )

    previous_stages = get_stage_iterator()
    last_stage_id = (
        previous_stages.next().stageId() if previous_stages.hasNext() else -1
    )
    action()
    stages_newest_first = get_stage_iterator()
    new_stages = []
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        new_stages.append(stage)
    return new_stages
