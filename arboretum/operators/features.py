"""Feature preparation: category dictionaries, encoders, feature vectors, labels and keyed splits.

Dictionaries are learned on training rows only and reused for every other
row, so a category keeps its code even where its rank differs in the test
data. Values unseen in training, and NULL, take one extra code per
attribute. The encoders are stock Spark ML stages, so they persist with the
model and run as JVM expressions at scoring time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arboretum.functions.text import md5_bucket
from arboretum.operators.profile import unpivot
from arboretum.schema import FEATURES, LABEL, MIN_BINS, NOMINAL, NUMERIC, SEED

VALUE_SUFFIX = "__value"
CODE_SUFFIX = "__code"
FEATURES_COL = "features"
LABEL_COL = "label"

# The characters U+0000-U+0020, written for a Spark SQL string literal.
_CONTROL_AND_SPACE_SQL = "'" + "".join(f"\\u{code:04x}" for code in range(0x21)) + "'"


# ------------------------------------------------------------ dictionaries

def category_dictionary(train: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(attribute, value, n, code) learned from training rows, most frequent value first.

    Ties go to the smaller value in code-point order. Each attribute also gets
    a row with value NULL, n 0 and the next code: the code of unseen and NULL
    values.
    """
    columns = columns or NOMINAL
    freq = (unpivot(train, columns).where(F.col("value").isNotNull())
            .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("attribute").orderBy(F.desc("n"), F.asc("value"))
    codes = freq.withColumn("code", (F.row_number().over(order) - 1).cast("int"))
    unseen = codes.groupBy("attribute").agg(F.count(F.lit(1)).cast("int").alias("code")).select(
        "attribute", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"), "code")
    return codes.unionByName(unseen)


def trim_stage(columns: list[str] | None = None) -> SQLTransformer:
    """A persistable stage adding ``<col>__value``: the column trimmed of U+0000-U+0020."""
    columns = columns or NOMINAL
    # Trimming a set of characters is slow, so text without any of them at its ends stays as it is.
    exprs = ", ".join(f"CASE WHEN `{c}` < '!' OR substring(CAST(`{c}` AS BINARY), -1, 1) < X'21' THEN trim(BOTH {_CONTROL_AND_SPACE_SQL} FROM `{c}`) "
                      f"ELSE `{c}` END AS `{c}{VALUE_SUFFIX}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def fit_encoders(train: DataFrame, columns: list[str] | None = None) -> StringIndexerModel:
    """One multi-column indexer over trimmed values: frequency order, unseen kept as an extra code."""
    columns = columns or NOMINAL
    indexer = StringIndexer(
        inputCols=[c + VALUE_SUFFIX for c in columns], outputCols=[c + CODE_SUFFIX for c in columns],
        stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(trim_stage(columns).transform(train))


def fit_label(train: DataFrame) -> StringIndexerModel:
    """Label dictionary: classes by descending training count, ties by value; no unseen code."""
    return StringIndexer(inputCol=LABEL, outputCol=LABEL_COL, stringOrderType="frequencyDesc",
                         handleInvalid="error").fit(train)


def assembler() -> VectorAssembler:
    """The 14-slot vector: six numbers, then the eight nominal codes."""
    return VectorAssembler(inputCols=NUMERIC + [c + CODE_SUFFIX for c in NOMINAL], outputCol=FEATURES_COL)


@dataclass
class Encoding:
    """Encoders and label dictionary learned on one set of training rows.

    ``encoders`` turns each trimmed nominal value into its code;
    ``dictionaries`` lists each attribute's values in code order.
    """

    encoders: Transformer
    label: StringIndexerModel
    dictionaries: list[list[str]]
    n_rows: int | None = None

    @property
    def classes(self) -> list[str]:
        return list(self.label.labels)

    @property
    def n_categories(self) -> list[int]:
        """Per nominal slot: training values plus one for the unseen code."""
        return [len(labels) + 1 for labels in self.dictionaries]

    @property
    def max_bins(self) -> int:
        return max([MIN_BINS] + self.n_categories)

    def feature_model(self) -> PipelineModel:
        """Raw census fields in, ``features`` out: trim, encode, assemble."""
        return PipelineModel(stages=[trim_stage(), self.encoders, assembler()])

    def features(self, rows: DataFrame) -> DataFrame:
        return self.feature_model().transform(rows)

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Rows with ``features`` and the numeric ``label``; fails on a class unseen in training."""
        return self.label.transform(self.features(rows))


def fit_encoding(train: DataFrame) -> Encoding:
    """Encoding learned with Spark ML's StringIndexer (two passes over the rows)."""
    encoders = fit_encoders(train)
    return Encoding(encoders=encoders, label=fit_label(train),
                    dictionaries=[list(labels) for labels in encoders.labelsArray])


def encoding_from_dictionaries(dictionaries: list[list[str]], classes: list[str],
                               n_rows: int | None = None) -> Encoding:
    """Encoding from dictionaries already in code order, one indexer stage per attribute.

    ``n_rows`` is the number of labelled rows the dictionaries were learned on.
    """
    stages = [StringIndexerModel.from_labels(labels, inputCol=a + VALUE_SUFFIX, outputCol=a + CODE_SUFFIX,
                                             handleInvalid="keep")
              for a, labels in zip(NOMINAL, dictionaries)]
    label = StringIndexerModel.from_labels(classes, inputCol=LABEL, outputCol=LABEL_COL, handleInvalid="error")
    return Encoding(encoders=PipelineModel(stages=stages), label=label,
                    dictionaries=[list(d) for d in dictionaries], n_rows=n_rows)


def feature_slot_map(encoding: Encoding) -> list[tuple[int, str, str, int | None, int]]:
    """(slot, attribute, kind, n_categories, max_bins) per feature slot."""
    counts = dict(zip(NOMINAL, encoding.n_categories))
    return [(slot, name, "nominal" if name in counts else "continuous", counts.get(name), encoding.max_bins)
            for slot, name in enumerate(FEATURES)]


def encoded_codes(encoding: Encoding, rows: DataFrame, keep: list[str]) -> DataFrame:
    """keep columns plus each nominal attribute replaced by its code (double)."""
    coded = encoding.encoders.transform(trim_stage().transform(rows))
    return coded.select(*keep, *[F.col(c + CODE_SUFFIX).alias(c) for c in NOMINAL])


def features_as_array(df: DataFrame) -> DataFrame:
    return df.withColumn(FEATURES_COL, vector_to_array(F.col(FEATURES_COL)))


# ----------------------------------------------------------------- splits

def holdout_part(key: str = "person_id", seed: int = SEED, fit_percent: int = 66):
    """``fit`` when MD5-bucket(seed:key) mod 100 < fit_percent, else ``validation``."""
    return F.when(md5_bucket(F.col(key), f"{seed}:", 100) < F.lit(fit_percent), F.lit("fit")).otherwise(
        F.lit("validation"))


def fold_of(key: str = "person_id", seed: int = SEED, n_folds: int = 10):
    """Fold number: MD5-bucket(seed:key) mod n_folds."""
    return md5_bucket(F.col(key), f"{seed}:", n_folds)


def curve_bucket(key: str = "person_id"):
    """MD5-bucket(curve:key) mod 1000, used to draw nested training subsets."""
    return md5_bucket(F.col(key), "curve:", 1000)
