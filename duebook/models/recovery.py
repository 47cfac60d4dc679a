"""Recovery rate models: predictions for new accounts, and agent rates adjusted for portfolio mix."""

from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.domain import LAST_CLOSED_DAY
from duebook.functions.accounts import balance_recovered
from duebook.functions.money import clamp_share, amount_or_zero, safe_divide
from duebook.models import learning
from duebook.operators.frames import union_by_name
from duebook.sources.book import open_book
from duebook.sources.lakehouse import Lakehouse
from duebook.sources.scratch import materialize

_FACTORS = ("assigned_agent", "original_creditor", "debt_age_bucket")


def recovery_estimate(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    train_before: date = date(2025, 1, 1),
    score_from: date = date(2025, 7, 1),
    horizon_days: int = 180,
    last_day: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Predict the fraction of the balance collected within ``horizon_days``, using features known at placement.

    Metrics are computed on the scored accounts whose horizon had ended by ``last_day``. For newer
    accounts, ``actual_share`` is the fraction collected to date.
    """
    book = open_book(spark, book_dir)
    book.store_accounts()
    cash_in_horizon = (
        book.with_account(book.well_formed_cash(), "placement_date")
        .filter(F.datediff("cash_date", "placement_date").between(0, horizon_days))
        .groupBy("account_id")
        .agg(F.sum("amount").alias("cash"))
    )
    actual_share = clamp_share(
        safe_divide(amount_or_zero("cash"), "original_balance")
    ).alias("actual_share")
    accounts = materialize(
        learning.build_account_profiles(book)
        .join(cash_in_horizon, "account_id", "left")
        .select(
            "account_id", "placement_date", actual_share, *learning.PLACEMENT_FEATURES
        )
    )
    placement_date = F.col("placement_date")
    model = learning.fit_share_model(
        accounts.filter(placement_date < train_before),
        learning.PLACEMENT_FEATURES,
        "actual_share",
    )
    scored = learning.score(
        model, accounts.filter(placement_date >= score_from), "predicted_share"
    )
    matured = scored.filter(F.date_add(placement_date, horizon_days) <= last_day)
    metrics = learning.evaluate_predictions(matured, "actual_share", "predicted_share")
    learning.publish_model(
        Lakehouse(spark, output_dir), "recovery_estimate", model, metrics
    )
    return scored.select(
        "account_id", "placement_date", "actual_share", "predicted_share"
    )


def agent_adjusted_recovery(
    spark: SparkSession, book_dir: str, *, penalty: float = 10.0
) -> DataFrame:
    """Estimate each agent's recovery rate, controlling for creditor and debt age.

    Ridge regression models recovery as the overall mean plus additive effects for agent, creditor and
    age bucket. ``penalty`` shrinks agents with few accounts toward the mean. Accounts that share all
    three factors are pre-aggregated into one weighted row, which leaves the coefficients unchanged.
    """
    recovery_rate = clamp_share(safe_divide(balance_recovered(), "original_balance"))
    levels = [F.concat(F.lit(f"{factor}="), factor) for factor in _FACTORS]
    group_totals = materialize(
        open_book(spark, book_dir)
        .accounts.dropna(subset=[*_FACTORS, "current_balance"])
        .groupBy(*_FACTORS)
        .agg(F.count("*").alias("accounts"), F.sum(recovery_rate).alias("recovered"))
    )
    mean_recovery = safe_divide(F.sum("recovered"), F.sum("accounts"))
    agents = group_totals.groupBy("assigned_agent").agg(
        F.sum("accounts").alias("accounts"), mean_recovery.alias("raw_recovery")
    )
    overall_mean = group_totals.agg(mean_recovery).first()[0]
    if overall_mean is None:
        return agents.withColumn("adjusted_recovery", F.col("raw_recovery"))

    observations = group_totals.select(
        F.array(*levels).alias("levels"),
        (safe_divide("recovered", "accounts") - overall_mean).alias("label"),
        F.col("accounts").alias("weight"),
    )
    # Apply the ridge penalty as one zero-label pseudo-observation per level. MLlib rescales its built-in
    # penalty by the standard deviation of the data, so it would not match the requested value.
    priors = observations.select(F.explode("levels").alias("level")).distinct()
    priors = priors.select(
        F.array("level").alias("levels"),
        F.lit(0.0).alias("label"),
        F.lit(penalty).alias("weight"),
    )
    encoder = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=learning.UNLIMITED_VOCABULARY
    ).fit(observations)
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=1000, tol=1e-12
    )
    model = regression.fit(encoder.transform(union_by_name([observations, priors])))
    agent_features = encoder.transform(agents.withColumn("levels", F.array(levels[0])))
    return model.transform(agent_features).select(
        *agents.columns, (F.col("prediction") + overall_mean).alias("adjusted_recovery")
    )
