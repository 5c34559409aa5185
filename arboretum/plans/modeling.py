"""Training, model selection and evaluation of census decision trees.

Plans here keep the expensive parts few:

* Dictionaries for many training sets (folds, nested subsets) come from one
  aggregation of (set, attribute, value) counts; each set's dictionary is
  then a small table on the driver, turned into stock ``StringIndexerModel``
  stages. The counts are bounded by the attributes' cardinality.
* A depth sweep fits only its deepest tree. Spark grows trees level by level
  and a node's split does not depend on the depth limit, so shallower trees
  are that tree cut short (see ``operators.tree.truncate``); every depth is
  scored in one pass by compiled CASE expressions.
* Fitted trees on the same rows share one persisted copy of the encoded
  training rows, released when the plan ends.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboretum.functions.text import trim_ctl
from arboretum.operators import tree as trees
from arboretum.operators.features import (
    CODE_SUFFIX, FEATURES_COL, LABEL_COL, Encoding, assembler, encoding_from_dictionaries, fold_of, holdout_part, trim_stage,
)
from arboretum.operators.profile import unpivot
from arboretum.schema import FEATURES, LABEL, NOMINAL, NUMERIC, SEED, SWEEP_DEPTHS

_FIT_THREADS = 4
# Training rows of all trees that are fitted at the same time; Spark keeps a copy of them for each tree.
ROWS_AT_ONCE = 50_000_000
# Distinct values of the nominal attributes, over all training sets of a plan, that the driver takes at most. Each is a
# category of its own to the trees, so far fewer than this already make them slow; more mean junk in the input.
MOST_VALUES = 200_000


class TooManyValues(ValueError):
    """The nominal attributes have more distinct values than dictionaries can hold."""


# ---------------------------------------------------------------- encoders

def _ranked(counts: dict[str, int]) -> list[str]:
    """Values by descending count, ties by value in code-point order."""
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def _encoding_from_counts(feature_counts: dict[str, dict[str, int]], label_counts: dict[str, int]) -> Encoding:
    return encoding_from_dictionaries([_ranked(feature_counts.get(a, {})) for a in NOMINAL], _ranked(label_counts),
                                      n_rows=sum(label_counts.values()))


def _group_counts(examples: DataFrame, group: Column | None) -> dict:
    """{group: {attribute: {value: n}}} for the nominal attributes and the label."""
    keyed = examples.select((group if group is not None else F.lit(0)).alias("_g"),
                        *[trim_ctl(F.col(a)).alias(a) for a in NOMINAL], F.col(LABEL))
    counts = (unpivot(keyed, NOMINAL + [LABEL], keep=["_g"]).where(F.col("value").isNotNull())
              .groupBy("_g", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["attribute"]: r["count"] for r in counts.groupBy("attribute").count().collect()}
        if sum(sizes.values()) > MOST_VALUES:
            raise TooManyValues(f"more than {MOST_VALUES} distinct values: {sizes}")
        rows = counts.collect()
    finally:
        counts.unpersist()
    out: dict = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        out[r["_g"]][r["attribute"]][r["value"]] = r["n"]
    return out


def learn_encoding(rows: DataFrame) -> Encoding:
    """Encoders and label dictionary learned on ``rows`` in one aggregation."""
    counts = _group_counts(rows, None).get(0, {})
    return _encoding_from_counts({a: counts.get(a, {}) for a in NOMINAL}, counts.get(LABEL, {}))


def learn_encodings_excluding(rows: DataFrame, group: Column, groups: list[int]) -> dict[int, Encoding]:
    """For each group g, the encoding learned on the rows outside g (cross-validation)."""
    per = _group_counts(rows, group)
    total: dict = defaultdict(lambda: defaultdict(int))
    for g in per.values():
        for attr, values in g.items():
            for v, n in values.items():
                total[attr][v] += n
    out = {}
    for g in groups:
        own = per.get(g, {})
        rest = {attr: {v: n - own.get(attr, {}).get(v, 0) for v, n in values.items()
                       if n - own.get(attr, {}).get(v, 0) > 0} for attr, values in total.items()}
        out[g] = _encoding_from_counts({a: rest.get(a, {}) for a in NOMINAL}, rest.get(LABEL, {}))
    return out


def learn_encodings_by(rows: DataFrame, group: Column, sets: dict[str, list]) -> dict[str, Encoding]:
    """Several encodings from one aggregation: ``sets`` names each one's groups (their union)."""
    per = _group_counts(rows, group)
    out = {}
    for name, groups in sets.items():
        merged: dict = defaultdict(lambda: defaultdict(int))
        for g in groups:
            for attr, values in per.get(g, {}).items():
                for v, n in values.items():
                    merged[attr][v] += n
        out[name] = _encoding_from_counts({a: dict(merged.get(a, {})) for a in NOMINAL}, dict(merged.get(LABEL, {})))
    return out


def learn_nested_encodings(rows: DataFrame, tier: Column, tiers: list[int]) -> dict[int, Encoding]:
    """For each tier t, the encoding learned on the rows of tiers up to t (nested subsets)."""
    per = _group_counts(rows, tier)
    out = {}
    running: dict = defaultdict(lambda: defaultdict(int))
    for t in tiers:
        for attr, values in per.get(t, {}).items():
            for v, n in values.items():
                running[attr][v] += n
        out[t] = _encoding_from_counts({a: dict(running.get(a, {})) for a in NOMINAL}, dict(running.get(LABEL, {})))
    return out


# ----------------------------------------------------------------- fitting

@dataclass
class FittedTree:
    """A fitted tree with its encoding; its node table is read on first use."""

    encoding: Encoding
    tree: DecisionTreeClassificationModel
    spark: SparkSession
    max_depth: int
    n_train: int
    _nodes: trees.TreeNodes | None = None

    @property
    def nodes(self) -> trees.TreeNodes:
        if self._nodes is None:
            self._nodes = trees.read_nodes(self.spark, self.tree, self.encoding)
        return self._nodes

    def pipeline(self) -> PipelineModel:
        return trees.scoring_pipeline(self.encoding, self.tree)


# Rows in each partition of a training set; for large sets more, so that partitions stay few: at each level of a tree
# every partition sends its statistics of all nodes, megabytes for a deep tree, however few rows it has.
ROWS_PER_PARTITION, MOST_SMALL_PARTITIONS = 10_000, 48


def arranged(rows: DataFrame, n_rows: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Training rows in an order and partitioning that follow from the rows alone, with the columns ``keep`` beside them.

    Spark samples rows by partition to choose thresholds, so the same rows must lie alike for the same
    tree to grow, however many cores or files there are. Rows that are equal are interchangeable. A part of
    arranged rows, chosen by a filter, is arranged as well.
    """
    columns = [*FEATURES, LABEL]
    partitions = max(1, min(-(-n_rows // ROWS_PER_PARTITION), MOST_SMALL_PARTITIONS), n_rows // 1_000_000)
    return rows.select(*columns, *keep).repartition(partitions, *columns).sortWithinPartitions(*columns)


def fit_on(spark: SparkSession, rows: DataFrame, encoding: Encoding, max_depth: int,
           impurity: str = "entropy", seed: int = SEED) -> FittedTree:
    """Fit one tree on ``rows`` with a given encoding; refuses empty or too-small inputs."""
    n = _row_count(rows, encoding)
    trees.check_trainable(n, encoding)
    # Persisted so the tree's own passes (row count, split sampling, binning) encode the rows once.
    labelled = encoding.labelled(arranged(rows, n)).select(FEATURES_COL, LABEL_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = trees.fit_tree(labelled, encoding, max_depth, impurity, seed)
    finally:
        labelled.unpersist()
    return FittedTree(encoding, model, spark, max_depth, n)


def _row_count(rows: DataFrame, encoding: Encoding) -> int:
    """Training rows: known from the label counts the encoding was learned from."""
    return encoding.n_rows if encoding.n_rows is not None else rows.count()


def fit_many(spark: SparkSession, rows: DataFrame, encoding: Encoding,
             settings: list[tuple[int, str]], seed: int = SEED) -> dict[tuple[int, str], FittedTree]:
    """Fit several (max_depth, impurity) trees on the same persisted encoded rows, in parallel."""
    n = _row_count(rows, encoding)
    trees.check_trainable(n, encoding)
    labelled = encoding.labelled(arranged(rows, n)).select(FEATURES_COL, LABEL_COL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def one(setting):
            depth, impurity = setting
            model = trees.fit_tree(labelled, encoding, depth, impurity, seed)
            fitted = FittedTree(encoding, model, spark, depth, n)
            fitted.nodes  # read while the other fits run
            return setting, fitted

        with ThreadPoolExecutor(max_workers=min(_FIT_THREADS, len(settings))) as pool:
            return dict(pool.map(one, settings))
    finally:
        labelled.unpersist()


def fit_tree_on(spark: SparkSession, rows: DataFrame, max_depth: int, impurity: str = "entropy",
                seed: int = SEED) -> FittedTree:
    """Learn encoders on ``rows`` and fit one tree there."""
    return fit_on(spark, rows, learn_encoding(rows), max_depth, impurity, seed)


LEAF = "_leaf"


def with_leaf(encoded: DataFrame, fitted: FittedTree, name: str = LEAF) -> DataFrame:
    """Rows with ``features`` plus the id of the leaf each reaches in the fitted tree.

    Spark's model finds the leaf (numbered among leaves in preorder); the
    number maps to the node id of that leaf in the node table.
    """
    model = fitted.tree.copy()
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("").setLeafCol(name + "_index")
    ids = F.expr("array(" + ", ".join(str(leaf.id) for leaf in sorted(fitted.nodes.leaves(), key=lambda n: n.id)) + ")")
    out = model.transform(encoded)
    return out.withColumn(name, F.element_at(ids, F.col(name + "_index").cast("int") + 1)).drop(name + "_index")


def depth_predictions(fitted: FittedTree, depths) -> dict[int, Column]:
    """Per depth, the class predicted by the tree cut to that depth, from the ``_leaf`` column.

    A row's leaf in the deep tree determines its leaf in every cut of it, so
    one CASE expression per tree serves all depths.
    """
    return {d: trees.cut_predictions(fitted.nodes, d, F.col(LEAF)) for d in depths}


def error_of(pred: Column) -> Column:
    return F.avg(F.coalesce(pred != F.col(LABEL), F.lit(True)).cast("double"))


# ------------------------------------------------------------ the pipeline

def split_training(clean: DataFrame, key: str = "person_id") -> tuple[DataFrame, DataFrame]:
    """(fit rows, validation rows) of the clean training rows, by the keyed 66/34 split."""
    train = clean.where(F.col("dataset") == "train")
    part = holdout_part(key)
    return train.where(part == "fit"), train.where(part == "validation")


def sweep_depths(spark: SparkSession, fit: DataFrame, validation: DataFrame,
                 depths=SWEEP_DEPTHS, impurities=("entropy",), encoding: Encoding | None = None) -> DataFrame:
    """Validation error per (max_depth, impurity), with n_fit and n_validation.

    Encoders are learned on the fit rows. One tree per impurity is fitted at
    the largest depth; the others are its truncations, scored together.
    """
    encoding = encoding or learn_encoding(fit)
    deepest = max(depths)
    fitted = fit_many(spark, fit, encoding, [(deepest, imp) for imp in impurities])
    scored = encoding.features(validation)
    aggs = [F.count(F.lit(1)).alias("n_validation")]
    for imp in impurities:
        leaf = f"{LEAF}_{imp}"
        scored = with_leaf(scored, fitted[(deepest, imp)], leaf)
        for d in depths:
            pred = trees.cut_predictions(fitted[(deepest, imp)].nodes, d, F.col(leaf))
            aggs.append(error_of(pred).alias(f"{imp}_{d}"))
    wide = scored.agg(*aggs)
    n_fit = next(iter(fitted.values())).n_train
    rows = F.array(*[F.struct(F.lit(d).alias("max_depth"), F.lit(imp).alias("impurity"),
                              F.col(f"{imp}_{d}").alias("error")) for imp in impurities for d in depths])
    return wide.select(F.lit(n_fit).cast("bigint").alias("n_fit"), "n_validation", F.inline(rows))


def choose_depth(sweep_rows: list[tuple[int, float]]) -> tuple[int, float]:
    """The depth with the smallest error, ties to the shallower depth."""
    return min(sweep_rows, key=lambda de: (de[1], de[0]))


def _all_values(encodings: list[Encoding]) -> list[list[str]]:
    """Per nominal attribute, the values that any of the encodings knows."""
    return [sorted({v for e in encodings for v in e.dictionaries[i]}) for i in range(len(NOMINAL))]


def _recoded(coded: DataFrame, values: list[list[str]], encoding: Encoding) -> DataFrame:
    """Features under ``encoding`` of rows whose nominal attributes are places in ``values``.

    Looking a code up by its place costs little, so that rows are trimmed and encoded once for many encodings.
    """
    codes = []
    for a, known, own in zip(NOMINAL, values, encoding.dictionaries, strict=True):
        code = {v: i for i, v in enumerate(own)}
        places = ", ".join(f"{code.get(v, len(own))}D" for v in [*known, None])
        # Trees take a column for a number unless it is described as nominal.
        nominal = {"ml_attr": {"type": "nominal", "name": a + CODE_SUFFIX, "num_vals": len(own) + 1}}
        codes.append(F.element_at(F.expr(f"array({places})"), F.col(a) + 1).alias(a + CODE_SUFFIX, metadata=nominal))
    return assembler().transform(coded.select(*NUMERIC, *codes, LABEL)).select(FEATURES_COL, LABEL)


def kfold_errors(spark: SparkSession, train: DataFrame, depths=SWEEP_DEPTHS, n_folds: int = 10,
                 key: str = "person_id", parallelism: int = _FIT_THREADS) -> DataFrame:
    """Per fold and depth: the error on the fold of a tree fitted on the other folds.

    ``parallelism`` folds are fitted at a time, fewer if the training set is large.
    """
    fold = fold_of(key, n_folds=n_folds)
    numbered = train.select(*FEATURES, LABEL, fold.alias("_fold"))
    encodings = learn_encodings_excluding(numbered, F.col("_fold"), list(range(n_folds)))
    # Each row trains all folds but one, so its count is that of all folds over all but one.
    n_rows = sum(e.n_rows for e in encodings.values()) // max(1, n_folds - 1)
    for encoding in encodings.values():
        trees.check_trainable(encoding.n_rows, encoding)
    # Placed, sorted and encoded once; every fold's fit and scoring read their part of this copy.
    values = _all_values(list(encodings.values()))
    places = encoding_from_dictionaries(values, []).encoders.transform(trim_stage().transform(arranged(numbered, n_rows, keep=("_fold",))))
    with_fold = places.select(*NUMERIC, *[F.col(a + CODE_SUFFIX).cast("int").alias(a) for a in NOMINAL], LABEL, "_fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        deepest = max(depths)

        def one(k):
            others = encodings[k].label.transform(_recoded(with_fold.where(F.col("_fold") != k), values, encodings[k]))
            fitted = FittedTree(encodings[k], trees.fit_tree(others, encodings[k], deepest), spark, deepest, encodings[k].n_rows)
            fitted.nodes  # read in the worker, alongside the other folds' fits
            return k, fitted

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_folds, ROWS_AT_ONCE // max(1, n_rows)))) as pool:
            fitted = dict(pool.map(one, range(n_folds)))
        parts = []
        for k in range(n_folds):
            preds = depth_predictions(fitted[k], depths)
            held = with_leaf(_recoded(with_fold.where(F.col("_fold") == k), values, encodings[k]), fitted[k])
            parts.append(held.select(F.lit(k).alias("fold"), F.col(LABEL),
                                     *[p.alias(f"p{d}") for d, p in preds.items()]))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        per_fold = union.groupBy("fold").agg(*[error_of(F.col(f"p{d}")).alias(f"e{d}") for d in depths])
        rows = F.array(*[F.struct(F.lit(d).alias("max_depth"), F.col(f"e{d}").alias("error")) for d in depths])
        result = per_fold.select("fold", F.inline(rows)).collect()
    finally:
        with_fold.unpersist()
    return spark.createDataFrame(result, "fold int, max_depth int, error double")


def learning_curve(spark: SparkSession, fit: DataFrame, validation: DataFrame,
                   fractions=(0.1, 0.25, 0.5, 1.0), max_depth: int = 5, key: str = "person_id") -> DataFrame:
    """Validation error of a tree trained on nested, growing subsets of the fit rows."""
    from arboretum.operators.features import curve_bucket
    bucket = curve_bucket(key)
    limits = [int(round(1000 * f)) for f in fractions]
    tier = F.lit(len(limits) - 1)
    for i in reversed(range(len(limits))):
        tier = F.when(bucket < F.lit(limits[i]), F.lit(i)).otherwise(tier)
    # rows with bucket beyond the largest limit belong to no subset
    tiered = fit.withColumn("_tier", F.when(bucket < F.lit(limits[-1]), tier))
    encodings = learn_nested_encodings(tiered.where(F.col("_tier").isNotNull()), F.col("_tier"),
                                       list(range(len(limits))))

    def one(i):
        fitted = fit_on(spark, tiered.where(F.col("_tier") <= i), encodings[i], max_depth)
        fitted.nodes  # read in the worker, alongside the other subsets' fits
        return i, fitted

    with ThreadPoolExecutor(max_workers=_FIT_THREADS) as pool:
        fitted = dict(pool.map(one, range(len(limits))))
    parts = []
    for i, f in enumerate(fractions):
        pred = trees.prediction_expression(fitted[i].nodes)
        parts.append(encodings[i].features(validation).select(
            F.lit(float(f)).alias("fraction"), F.lit(fitted[i].n_train).cast("bigint").alias("n_train"),
            (pred != F.col(LABEL)).alias("wrong")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("fraction", "n_train").agg(F.avg(F.col("wrong").cast("double")).alias("error"))


def save_pipeline(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the whole scoring pipeline; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
