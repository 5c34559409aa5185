"""Decision trees: fitting, reading their nodes, and turning them into Spark expressions.

Trees are fitted by Spark ML's ``DecisionTreeClassifier`` (entropy, nominal
slots split by category subsets). A fitted tree is small, at most
2^(depth+1) - 1 nodes, so its node table is brought to the driver and
compiled into one nested CASE expression. That expression gives each row
its leaf without a Python worker, which serves three purposes:

* naming the leaf and the path of a row (rules, explanations);
* scoring a tree cut to a smaller depth: Spark grows a tree level by level
  and a node's split does not depend on the depth limit, so the depth-d
  tree is the depth-D tree cut at level d, with sibling leaves of equal
  prediction merged as Spark merges them;
* scoring many trees in one pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arboretum.operators.features import (
    CODE_SUFFIX, FEATURES_COL, LABEL_COL, Encoding, assembler, trim_stage,
)
from arboretum.schema import FEATURES, NOMINAL, POSITIVE_CLASS, SEED
from arboretum.session import run_dir

UNSEEN_NAME = "<unseen>"
PREDICTED_INCOME = "predicted_income"


class TooFewRows(ValueError):
    """The training rows cannot support the requested bins or are empty."""


# ------------------------------------------------------------------ fitting

def check_trainable(n_rows: int, encoding: Encoding) -> None:
    """Refuse to train on an empty table, or on fewer rows than a nominal slot has categories."""
    if n_rows == 0:
        raise TooFewRows("no training rows")
    widest = max(encoding.n_categories)
    if n_rows < widest:
        raise TooFewRows(f"{n_rows} training rows cannot hold a nominal slot with {widest} categories")


def tree_estimator(max_depth: int, max_bins: int, impurity: str = "entropy", seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def fit_tree(labelled: DataFrame, encoding: Encoding, max_depth: int, impurity: str = "entropy",
             seed: int = SEED) -> DecisionTreeClassificationModel:
    """Fit one tree on rows that carry ``features`` and ``label``."""
    return tree_estimator(max_depth, encoding.max_bins, impurity, seed).fit(labelled)


def scoring_pipeline(encoding: Encoding, tree: DecisionTreeClassificationModel) -> PipelineModel:
    """Raw census fields in; ``prediction``, ``probability`` and ``predicted_income`` out.

    Holds the trimming, the encoders, the assembly, the tree and the class
    names, so a saved copy scores raw records on its own.
    """
    names = IndexToString(inputCol="prediction", outputCol=PREDICTED_INCOME, labels=encoding.classes)
    return PipelineModel(stages=[trim_stage(), encoding.encoders, assembler(), tree, names])


def positive_probability(pipeline_output: DataFrame, classes: list[str]) -> Column:
    """Probability of the positive class from the tree's probability vector."""
    from pyspark.ml.functions import vector_to_array
    if POSITIVE_CLASS not in classes:
        return F.lit(0.0)
    return vector_to_array(F.col("probability"))[classes.index(POSITIVE_CLASS)]


# ---------------------------------------------------------------- node table

@dataclass
class Node:
    id: int
    prediction: float
    impurity: float
    counts: list[float]
    gain: float
    left: int
    right: int
    feature: int
    threshold: float | None
    left_categories: list[float] | None
    n_categories: int
    parent: int | None = None
    depth: int = 0

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


@dataclass
class TreeNodes:
    """A fitted tree's nodes, keyed by their preorder id (root 0)."""

    nodes: dict[int, Node]
    classes: list[str]
    dictionaries: list[list[str]] = field(default_factory=list)

    @property
    def root(self) -> Node:
        return self.nodes[0]

    def leaves(self) -> list[Node]:
        return [n for n in self.nodes.values() if n.is_leaf]

    @property
    def depth(self) -> int:
        return max(n.depth for n in self.nodes.values())


def read_nodes(spark: SparkSession, tree: DecisionTreeClassificationModel, encoding: Encoding,
               folder: str | None = None) -> TreeNodes:
    """Save the tree and read its node data back (a bounded, small table)."""
    folder = folder or run_dir(spark, "tree-nodes")
    tree.write().overwrite().save(folder)
    rows = spark.read.parquet(f"{folder}/data").collect()
    nodes: dict[int, Node] = {}
    for r in rows:
        split = r["split"]
        categorical = split["numCategories"] >= 0
        values = list(split["leftCategoriesOrThreshold"])
        nodes[r["id"]] = Node(
            id=r["id"], prediction=r["prediction"], impurity=r["impurity"],
            counts=list(r["impurityStats"]), gain=r["gain"], left=r["leftChild"], right=r["rightChild"],
            feature=split["featureIndex"],
            threshold=None if categorical or r["leftChild"] < 0 else values[0],
            left_categories=values if categorical and r["leftChild"] >= 0 else None,
            n_categories=split["numCategories"])
    stack = [(0, None, 0)]
    while stack:
        node_id, parent, depth = stack.pop()
        node = nodes[node_id]
        node.parent, node.depth = parent, depth
        if not node.is_leaf:
            stack += [(node.left, node_id, depth + 1), (node.right, node_id, depth + 1)]
    return TreeNodes(nodes=nodes, classes=encoding.classes,
                     dictionaries=[list(x) for x in encoding.dictionaries])


def truncate(tree: TreeNodes, max_depth: int) -> TreeNodes:
    """The tree Spark would have grown with a smaller depth limit.

    Nodes at ``max_depth`` become leaves; then, bottom up, a split whose two
    children are leaves with the same prediction becomes a leaf, as Spark
    prunes its trees.
    """
    kept: dict[int, Node] = {}

    def visit(node_id: int) -> Node:
        node = tree.nodes[node_id]
        copy = Node(**{k: getattr(node, k) for k in node.__dataclass_fields__})
        if node.is_leaf or node.depth >= max_depth:
            copy.left = copy.right = -1
            copy.threshold = copy.left_categories = None
            kept[node_id] = copy
            return copy
        left, right = visit(node.left), visit(node.right)
        if left.is_leaf and right.is_leaf and left.prediction == right.prediction:
            del kept[left.id]
            del kept[right.id]
            copy.left = copy.right = -1
            copy.threshold = copy.left_categories = None
        kept[node_id] = copy
        return copy

    visit(0)
    return TreeNodes(nodes=kept, classes=tree.classes, dictionaries=tree.dictionaries)


# ------------------------------------------------------------- expressions
#
# Trees become SQL text parsed once by ``F.expr``: building a nested CASE of a
# few hundred nodes through the Column API costs a gateway call per node.

def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double(value: float) -> str:
    return f"{float(value)!r}D"


def _slot_sql(slot: int) -> str:
    name = FEATURES[slot]
    return f"`{name}{CODE_SUFFIX}`" if name in NOMINAL else f"CAST(`{name}` AS DOUBLE)"


def _goes_left_sql(node: Node) -> str:
    col = _slot_sql(node.feature)
    if node.left_categories is not None:
        return f"{col} IN ({', '.join(_double(v) for v in node.left_categories)})"
    return f"{col} <= {_double(node.threshold)}"


def case_sql(tree: TreeNodes, value_sql) -> str:
    """Nested CASE text giving ``value_sql(leaf)`` for the leaf an encoded row reaches."""
    def build(node_id: int) -> str:
        node = tree.nodes[node_id]
        if node.is_leaf:
            return value_sql(node)
        return f"CASE WHEN {_goes_left_sql(node)} THEN {build(node.left)} ELSE {build(node.right)} END"
    return build(0)


def leaf_expression(tree: TreeNodes) -> Column:
    """The id of the leaf each encoded row reaches."""
    return F.expr(case_sql(tree, lambda leaf: str(leaf.id)))


def class_of(tree: TreeNodes, prediction: float) -> str:
    return tree.classes[int(prediction)]


def prediction_expression(tree: TreeNodes) -> Column:
    """The predicted class name of an encoded row."""
    return F.expr(case_sql(tree, lambda leaf: sql_string(class_of(tree, leaf.prediction))))


def enclosing_leaf(deep: TreeNodes, cut: TreeNodes, leaf_id: int) -> Node:
    """The leaf of a cut tree that holds the rows of ``leaf_id`` in the deeper tree."""
    node_id = leaf_id
    while not (node_id in cut.nodes and cut.nodes[node_id].is_leaf):
        node_id = deep.nodes[node_id].parent
    return cut.nodes[node_id]


def cut_predictions(deep: TreeNodes, depth: int, leaf: Column) -> Column:
    """Class predicted by the tree cut to ``depth``, from the deep tree's leaf id column."""
    cut = truncate(deep, depth)
    names = {l.id: sql_string(class_of(cut, enclosing_leaf(deep, cut, l.id).prediction)) for l in deep.leaves()}
    # Taken by place, as a map would be searched from its start for every row.
    places = ", ".join(names.get(i, "NULL") for i in range(max(names) + 1))
    return F.element_at(F.expr(f"array({places})"), leaf + 1)


# --------------------------------------------------------- readable forms

def _value_name(tree: TreeNodes, slot: int, code: float) -> str:
    labels = tree.dictionaries[NOMINAL.index(FEATURES[slot])]
    code = int(code)
    return labels[code] if code < len(labels) else UNSEEN_NAME


def _category_names(tree: TreeNodes, node: Node, left: bool) -> list[str]:
    chosen = {int(v) for v in node.left_categories}
    codes = sorted(chosen) if left else [c for c in range(node.n_categories) if c not in chosen]
    return [_value_name(tree, node.feature, c) for c in codes]


def condition(tree: TreeNodes, node: Node, left: bool) -> str:
    """The readable condition a row meets to go to the given side of ``node``."""
    name = FEATURES[node.feature]
    if node.left_categories is not None:
        return f"{name} IN ({', '.join(_category_names(tree, node, left))})"
    return f"{name} {'<=' if left else '>'} {node.threshold}"


def paths(tree: TreeNodes) -> dict[int, list[str]]:
    """Per leaf id, the conditions from root to leaf."""
    out: dict[int, list[str]] = {}

    def walk(node_id: int, conds: list[str]) -> None:
        node = tree.nodes[node_id]
        if node.is_leaf:
            out[node_id] = conds
            return
        walk(node.left, conds + [condition(tree, node, True)])
        walk(node.right, conds + [condition(tree, node, False)])

    walk(0, [])
    return out


def node_rows(tree: TreeNodes) -> list[tuple]:
    """Rows of the node table, one per node."""
    pos = tree.classes.index(POSITIVE_CLASS) if POSITIVE_CLASS in tree.classes else None
    out = []
    for n in sorted(tree.nodes.values(), key=lambda x: x.id):
        left_values = (_category_names(tree, n, True) if n.left_categories is not None else None)
        out.append((
            n.id, n.parent, n.depth, n.is_leaf,
            None if n.is_leaf else FEATURES[n.feature],
            None if n.is_leaf or n.left_categories is not None else float(n.threshold),
            left_values, class_of(tree, n.prediction),
            int(round(sum(n.counts))), int(round(n.counts[pos])) if pos is not None else 0,
            float(n.impurity), None if n.is_leaf else float(n.gain)))
    return out


NODE_SCHEMA = T.StructType([
    T.StructField("node_id", T.IntegerType()), T.StructField("parent_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("is_leaf", T.BooleanType()),
    T.StructField("attribute", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left_values", T.ArrayType(T.StringType())), T.StructField("prediction", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_over_50k", T.LongType()),
    T.StructField("impurity", T.DoubleType()), T.StructField("gain", T.DoubleType()),
])


def node_table(spark: SparkSession, tree: TreeNodes) -> DataFrame:
    return spark.createDataFrame(node_rows(tree), NODE_SCHEMA)


def rules_table(spark: SparkSession, tree: TreeNodes) -> DataFrame:
    """One row per leaf: leaf_id, rule, prediction, n_rows."""
    rules = paths(tree)
    rows = [(leaf.id, " AND ".join(rules[leaf.id]), class_of(tree, leaf.prediction), int(round(sum(leaf.counts))))
            for leaf in sorted(tree.leaves(), key=lambda x: x.id)]
    return spark.createDataFrame(rows, "leaf_id int, rule string, prediction string, n_rows bigint")


def importance_table(spark: SparkSession, tree: TreeNodes) -> DataFrame:
    """Per feature attribute: row count times gain summed over its splits, normalised to 1."""
    raw = {name: 0.0 for name in FEATURES}
    for n in tree.nodes.values():
        if not n.is_leaf:
            raw[FEATURES[n.feature]] += sum(n.counts) * n.gain
    total = sum(raw.values())
    rows = [(name, raw[name] / total if total > 0 else 0.0) for name in FEATURES]
    return spark.createDataFrame(rows, "attribute string, importance double")


def path_expression(tree: TreeNodes) -> Column:
    """Per encoded row, the array of conditions on its path."""
    rules = paths(tree)

    def array_sql(leaf: Node) -> str:
        return f"CAST(array({', '.join(sql_string(c) for c in rules[leaf.id])}) AS ARRAY<STRING>)"
    return F.expr(case_sql(tree, array_sql))
