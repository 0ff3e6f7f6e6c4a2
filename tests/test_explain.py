from pyspark.sql import functions as F
from tabstudy.operators import models as M
from tabstudy.sources.model_io import scan_tree_nodes
from tests.helpers import separable_rows


def _paths(rules):
    """Leaf id -> list of (feature, op, value, holds) conditions from the root."""
    by_id = {r.node_id: r for r in rules}
    children = {}
    for r in rules:
        if r.parent_id is not None:
            children.setdefault(r.parent_id, {})[r.side] = r.node_id
    out = {}
    for r in rules:
        if not r.is_leaf:
            continue
        conds, node = [], r
        while node.parent_id is not None:
            parent = by_id[node.parent_id]
            value = parent.threshold if parent.op == "<=" else parent.categories
            conds.append((parent.feature, parent.op, value, node.side == "left"))
            node = parent
        out[r.node_id] = list(reversed(conds))
    return out


def _condition(feature, op, value, holds):
    c = F.col(feature).cast("double") <= value if op == "<=" else F.col(feature).cast("double").isin(*value)
    return c if holds else ~c


def test_saved_nodes_obey_count_laws(spark, scratch):
    data = separable_rows(spark)
    train = data.where("split = 'train'")
    model = M.decision_tree(5, 1).fit(train)
    model.write().overwrite().save(scratch + "/m")
    model.write().overwrite().save(scratch + "/m")
    nodes = {r.id: r for r in scan_tree_nodes(spark, scratch + "/m").collect()}
    assert sorted(nodes) == list(range(len(nodes)))
    for n in nodes.values():
        if n.leftChild < 0:
            assert n.rightChild == -1
        else:
            assert n.split.numCategories == -1 and len(n.split.leftCategoriesOrThreshold) == 1
            assert n.rawCount == nodes[n.leftChild].rawCount + nodes[n.rightChild].rawCount
    assert sum(n.rawCount for n in nodes.values() if n.leftChild < 0) == train.count()
