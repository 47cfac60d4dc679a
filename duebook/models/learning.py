"""Shared logistic regression scorecard for predicting probabilities and fractions.

All features are categorical or bucketed, and each level seen in training gets its own coefficient.
Null is treated as a separate level, and unseen or misspelt levels contribute nothing to the score.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import clamp_share, safe_divide, round_half_even
from duebook.operators.frames import create_literal_df, union_by_name
from duebook.operators.sizing import repartition_by_keys
from duebook.sources.book import Book
from duebook.sources.lakehouse import MODELS, Lakehouse
from duebook.sources.versions import commit_version

log = logging.getLogger(__name__)

# With its default vocabulary size, CountVectorizer would drop the rarest levels.
UNLIMITED_VOCABULARY = 2**31 - 1

# The solver launches one task per partition on every iteration, so use partitions of twice the usual size.
_EXAMPLE_WEIGHT = 0.5

DEBTOR_FEATURES = ("region", "age_band", "employment_status")

# Features available on an account's placement date.
PLACEMENT_FEATURES = (
    "original_creditor",
    "assigned_agent",
    "balance_class",
    *DEBTOR_FEATURES,
)


def build_account_profiles(book: Book) -> DataFrame:
    """Return the clean accounts that have an ID, with their ``PLACEMENT_FEATURES``."""
    accounts = book.with_debtor(book.identified_accounts, *DEBTOR_FEATURES)
    return accounts.withColumn("balance_class", log_bucket(F.col("original_balance")))


def log_bucket(value: Column) -> Column:
    """Bucket an amount, count or age on a log scale, with two buckets per doubling."""
    return F.floor(F.log2(value + 1) * 2)


def fraction_bucket(fraction: Column) -> Column:
    """Map a fraction to a bucket from 0 to 10."""
    return F.floor(clamp_share(fraction) * 10)


def fit_share_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 10.0,
) -> PipelineModel:
    """Fit a model to predict ``label_col``, which is a boolean or a fraction from 0 to 1.

    ``penalty`` is an L2 regularization strength that does not scale with the data, so it shrinks rare
    levels and barely affects common ones. One synthetic example with label 0.5 keeps the fit well defined
    when the training set is empty or all labels are equal. Feature vectors are sparse, so task memory
    grows only linearly with the number of levels.
    """
    synthetic_df = create_literal_df(train_df.sparkSession, ["share"], [(0.5,)])
    padded = union_by_name(
        [
            train_df.select(
                *feature_cols, F.col(label_col).cast("double").alias("share")
            ),
            synthetic_df,
        ]
    )
    levels_sql = ", ".join(f"concat_ws('=', '{name}', {name})" for name in feature_cols)
    encoder = Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, array({levels_sql}) AS levels FROM __THIS__"
            ),
            CountVectorizer(
                inputCol="levels", outputCol="features", vocabSize=UNLIMITED_VOCABULARY
            ),
        ]
    ).fit(padded)
    # Expand a fractional label into a negative and a positive example, weighted by 1 - share and share.
    outcomes = F.posexplode(F.array(1 - F.col("share"), "share")).alias(
        "label", "weight"
    )
    repartitioned = repartition_by_keys(padded, feature_cols, _EXAMPLE_WEIGHT)
    weighted = (
        encoder.transform(repartitioned)
        .select("features", outcomes)
        .filter("weight > 0")
    )
    # Divide by the row count because MLlib scales its penalty by the total example weight.
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty / padded.count(),
        standardization=False,
        maxIter=500,
    )
    return PipelineModel([*encoder.stages, regression.fit(weighted)])


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``, a non-null value from 0 to 1.

    Predictions are rounded to eight decimal places, as the lowest digits vary with task completion order.
    """
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *df.columns, round_half_even(probability, 8).alias(output_col)
    )


def evaluate_predictions(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row of metrics: row count, mean label, mean prediction, mean squared error and ROC AUC.

    AUC is computed from a histogram of predictions rounded to four decimal places (at most 10,001 rows).
    """
    actual = F.col(label_col).cast("double")
    predicted = F.col(prediction_col)
    histogram = scored.groupBy(F.round(predicted, 4).alias("level")).agg(
        F.count("*").alias("cases"),
        F.sum(actual).alias("hits"),
        F.sum(1 - actual).alias("misses"),
        F.sum(predicted).alias("predicted"),
        F.sum((actual - predicted) ** 2).alias("error"),
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("level")) - F.col("misses") / 2
    )
    return histogram.withColumn("pairs_won", F.col("hits") * negatives_below).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        safe_divide(F.sum("hits"), F.sum("cases")).alias("mean_actual"),
        safe_divide(F.sum("predicted"), F.sum("cases")).alias("mean_predicted"),
        safe_divide(F.sum("error"), F.sum("cases")).alias("mean_squared_error"),
        safe_divide(F.sum("pairs_won"), F.sum("hits") * F.sum("misses")).alias(
            "roc_area"
        ),
    )


def publish_model(
    lakehouse: Lakehouse, name: str, model: PipelineModel, metrics: DataFrame
) -> None:
    """Save a model as ``models/<name>`` and its holdout metrics as the table ``<name>_quality``."""
    commit_version(
        lakehouse.spark,
        lakehouse.path(MODELS, name),
        "",
        lambda version: model.save(version.folder),
    )
    log.info(
        "%s: %s", name, lakehouse.replace(MODELS, f"{name}_quality", metrics).first()
    )


def load_model(lakehouse: Lakehouse, name: str) -> PipelineModel:
    """Load a published model to ``score`` new rows that have its feature columns."""
    return PipelineModel.load(lakehouse.location(MODELS, name))
