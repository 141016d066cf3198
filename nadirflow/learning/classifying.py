"""Train a binary classifier on a table's training split and score every row."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, exp, lit

from nadirflow.sources.workspace import cached

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

# Hold out 1 in N for the test split.
HOLD_OUT_EVERY = 5

# Trains on examples and adds a `probability` column to rows that have the named features.
Learner = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def with_probability(
    rows: DataFrame, features: Sequence[str], learner: Learner
) -> DataFrame:
    """Train on the rows whose `split` is 'train' and add the `probability` that `label` is true.

    Features must not be null. Unless both classes are present, training is skipped and every row
    gets the only observed label, or 0 if there is none.
    """
    train_df = _with_feature_vector(rows.filter(col("split") == TRAIN), features)
    with cached(train_df.select("features", col("label").cast("double"))) as examples:
        positive_rate = examples.agg(avg("label")).first()[0] or 0.0
        if positive_rate in (0.0, 1.0):
            return rows.withColumn("probability", lit(positive_rate))
        return learner(examples, rows, features)


def logistic_regression(
    examples: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """A `Learner` that fits a logistic regression and scores with a native column expression."""
    model = LogisticRegression(maxIter=15, regParam=1e-4).fit(examples)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return rows.withColumn("probability", 1 / (1 + exp(-sum(terms, model.intercept))))


def random_forest(
    examples: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """A `Learner` that fits a random forest, suited to features with threshold effects."""
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=3, seed=1
    )
    # Copying drops the training summary, which references the session and can't be serialized.
    model = forest.fit(examples).copy().setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(_with_feature_vector(rows, features))
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array(*features)))
