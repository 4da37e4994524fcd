"""Rows that the joins of a finished query made."""


def joined_rows(df) -> int:
    """Collect ``df`` and return the most rows that one of its joins put out."""
    df.collect()
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if "Join" in name:
            most = max(most, node.metrics().apply("numOutputRows").value())
    return most
