"""Model tests: holdout accuracy, closed-form solutions, synthetic effects and data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duebook.models import learning
from duebook.models.channels import compute_channel_stats, next_best_channel
from duebook.models.forecast import cash_forecast, forecast_series
from duebook.models.promise_risk import build_promise_features, ptp_break_risk
from duebook.models.propensity import build_account_snapshots, payment_propensity
from duebook.models.recovery import agent_adjusted_recovery, recovery_estimate
from duebook.models.segments import debtor_segments
from duebook.models.uplift import settlement_uplift
from duebook.session import run_concurrently
from duebook.sources.book import open_book
from duebook.sources.lakehouse import GOLD, MODELS, Lakehouse
from tests.support.books import table, write_book
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows
from tests.support.hostile import generate_adversarial_tables

MAY_1 = date(2026, 5, 1)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_break_risk_ranks_holdout_promises_and_saved_model_reproduces_scores(
    spark, sample
):
    lakehouse = Lakehouse(spark)
    scored = ptp_break_risk(spark, sample, lakehouse.root)
    holdout_sql = """SELECT ptp_id, account_id, created_date, promised_amount, status FROM clean_ptps
        WHERE created_date >= '2026-01-01'"""
    assert_same_rows(
        scored.drop("break_probability"), fetch_sql_rows(sample, holdout_sql)
    )

    resolved = scored.where("status IN ('kept', 'broken')").toPandas()
    is_broken = resolved.status == "broken"
    auc = roc_area(resolved.status == "broken", resolved.break_probability)
    assert auc >= 0.65
    assert resolved.break_probability.mean() == pytest.approx(
        is_broken.mean(), abs=0.04
    )
    assert lakehouse.read(
        MODELS, "ptp_break_risk_quality"
    ).first().roc_area == pytest.approx(auc, abs=1e-3)

    promises = build_promise_features(open_book(spark, sample)).where(
        "created_date >= '2026-01-01'"
    )
    rescored = learning.score(
        learning.load_model(lakehouse, "ptp_break_risk"), promises, "break_probability"
    )
    assert_same_rows(rescored.select(*scored.columns), scored)


def test_propensity_predicts_holdout_month(spark, sample):
    scored = payment_propensity(spark, sample)
    labels_sql = """SELECT account_id, account_id IN (SELECT account_id FROM clean_payments
            WHERE payment_date BETWEEN '2026-05-01' AND '2026-05-31')
        FROM clean_accounts WHERE account_id IS NOT NULL AND placement_date < '2026-05-01'"""
    assert_same_rows(scored.drop("pay_probability"), fetch_sql_rows(sample, labels_sql))
    predictions = scored.toPandas()
    assert roc_area(predictions.paid, predictions.pay_probability) >= 0.8
    assert predictions.pay_probability.mean() == pytest.approx(
        predictions.paid.mean(), abs=0.01
    )


def test_recovery_estimate_beats_training_mean_baseline(spark, sample):
    shares_sql = """SELECT account_id, placement_date, least(1, coalesce(
            sum(amount) FILTER (cash_date - placement_date BETWEEN 0 AND 180), 0)::DOUBLE / original_balance)
        FROM clean_accounts LEFT JOIN clean_cash USING (account_id)
        WHERE account_id IS NOT NULL AND {} GROUP BY account_id, placement_date, original_balance"""
    scored = recovery_estimate(spark, sample)
    assert_same_rows(
        scored.drop("predicted_share"),
        fetch_sql_rows(sample, shares_sql.format("placement_date >= '2025-07-01'")),
    )
    training_mean = np.mean(
        [
            share
            for *_, share in fetch_sql_rows(
                sample, shares_sql.format("placement_date < '2025-01-01'")
            )
        ]
    )
    matured = scored.where("placement_date < '2025-12-01'").toPandas()
    squared_errors = [
        ((matured.actual_share - y_pred) ** 2).sum()
        for y_pred in (matured.predicted_share, training_mean)
    ]
    assert squared_errors[0] < 0.98 * squared_errors[1]


def test_high_cardinality_feature_gets_one_coefficient_per_level(spark):
    agents = spark.range(5000).select(
        F.col("id").alias("agent"), (F.col("id") % 2 == 0).alias("pays")
    )
    model = learning.fit_share_model(
        agents.union(agents), ["agent"], "pays", penalty=0.5
    )
    scored = rows(learning.score(model, agents, "chance"), "pays", "chance")
    assert all(
        probability > 0.7 if label else probability < 0.3
        for label, probability in scored
    )


def test_snapshot_partitions_scale_with_input_size(
    large_spark, hostile_book, every_row_sampled, monkeypatch
):
    expected = rows(
        build_account_snapshots(open_book(large_spark, hostile_book), MAY_1)
    )
    monkeypatch.setattr("duebook.operators.sizing.ROWS_PER_TASK", 200)
    snapshots = build_account_snapshots(open_book(large_spark, hostile_book), MAY_1)
    actual = rows(snapshots.select("*", F.spark_partition_id()))
    assert len({row[-1] for row in actual}) > 4
    assert_same_rows([row[:-1] for row in actual], expected)


def test_training_partitions_scale_with_input_size(large_spark, tmp_path, monkeypatch):
    path = str(tmp_path / "examples")
    original_fit = learning.LogisticRegression.fit
    partition_counts = []
    large_spark.range(0, 400, 1, 1).selectExpr(
        "id % 40 AS agent", "id % 2 AS pays"
    ).write.parquet(path)

    def spy_fit(estimator, weighted_df):
        partition_counts.append(weighted_df.rdd.getNumPartitions())
        return original_fit(estimator, weighted_df)

    monkeypatch.setattr(learning.LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr("duebook.operators.sizing.ROWS_PER_TASK", 25)
    train_df = large_spark.read.parquet(path)
    scored = learning.score(
        learning.fit_share_model(train_df, ["agent"], "pays"), train_df, "chance"
    )
    assert partition_counts == [8]
    assert all(
        round(probability) == label
        for label, probability in rows(scored, "pays", "chance")
    )


def test_future_data_does_not_leak_into_predictions(spark, tmp_path):
    tables = generate_adversarial_tables(seed=1)
    # This account's only fact row is in the future, so even its existence must not affect predictions.
    tables["accounts"] += table(
        "src_order account_id original_balance placement_date",
        (999, "quiet", 50, "2026-01-01"),
    )
    tables["payments"] += table(
        "account_id amount payment_date landed_date", ("quiet", 5, MAY_1, MAY_1)
    )
    original_book = write_book(tmp_path / "true", **tables)
    tables["accounts"] = [
        row | {"status": "settled", "current_balance": 0} for row in tables["accounts"]
    ]
    tables["ptps"] = [
        row | {"status": "kept"} if (row["created_date"] or MAY_1).year >= 2026 else row
        for row in tables["ptps"]
    ]
    for feed in ("payments", "settlements"):
        tables[feed] = [row for row in tables[feed] if row["landed_date"] < MAY_1]
    columns_by_job = {
        payment_propensity: ["account_id", "pay_probability"],
        ptp_break_risk: ["ptp_id", "account_id", "break_probability"],
        cash_forecast: ["cash_date", "forecast_cash"],
    }
    modified_book = write_book(tmp_path / "rewritten", **tables)
    runs = [
        (job, book) for job in columns_by_job for book in (original_book, modified_book)
    ]
    results = run_concurrently(
        spark, lambda run: rows(run[0](spark, run[1]), *columns_by_job[run[0]]), runs
    )
    for original_rows, modified_rows in zip(results[::2], results[1::2]):
        assert original_rows and all(row[-1] >= 0 for row in original_rows)
        assert_same_rows(modified_rows, original_rows)


def test_models_handle_empty_input(spark, empty_book):
    jobs = [
        agent_adjusted_recovery,
        debtor_segments,
        next_best_channel,
        payment_propensity,
        ptp_break_risk,
        recovery_estimate,
        settlement_uplift,
    ]
    assert not any(
        run_concurrently(spark, lambda job: rows(job(spark, empty_book)), jobs)
    )
    assert (
        rows(cash_forecast(spark, empty_book), "actual_cash", "forecast_cash")
        == [(0, 0)] * 31
    )


@pytest.mark.parametrize("book", ["sample", "hostile_book"])
def test_agent_effects_match_closed_form_ridge_solution(request, spark, book):
    book = request.getfixturevalue(book)
    query = """SELECT assigned_agent, original_creditor, debt_age_bucket,
        (original_balance::DOUBLE - current_balance) / original_balance FROM clean_accounts"""
    accounts = pd.DataFrame(
        fetch_sql_rows(book, query), columns=["agent", "creditor", "bucket", "recovery"]
    ).dropna()
    recovery = accounts.pop("recovery").clip(0, 1)
    design = pd.get_dummies(accounts, dtype=float)
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (recovery - recovery.mean()),
    )
    effects = dict(zip(design.columns, coefficients))
    expected = [
        (agent, len(group), group.mean(), recovery.mean() + effects[f"agent_{agent}"])
        for agent, group in recovery.groupby(accounts.agent)
    ]
    assert_same_rows(agent_adjusted_recovery(spark, book), expected)


def test_segments_have_low_inertia_and_match_across_spark_configs(
    spark, large_spark, sample
):
    lakehouse = Lakehouse(spark)
    segmented = debtor_segments(spark, sample, lakehouse.root)
    debtors = segmented.toPandas()
    points = np.log(debtors[["accounts", "total_original"]].astype(float)).assign(
        repaid=debtors.repaid_share
    )
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(debtors.segment).mean()
    distances = ((points.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.total_original.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == debtors.segment).mean() >= 0.98
    assert (
        distances[debtors.index, debtors.segment].sum()
        <= 0.4 * (points.to_numpy() ** 2).sum()
    )
    sizes = rows(lakehouse.read(GOLD, "debtor_segment_centres"), "segment", "debtors")
    assert dict(sizes) == debtors.segment.value_counts().to_dict()
    assert_same_rows(debtor_segments(large_spark, sample), segmented)


def test_identical_debtors_share_a_segment(spark, tmp_path):
    accounts = table(
        "account_id debtor_id original_balance",
        *((name, name, "33.33") for name in "ABCDEFG"),
    )
    segmented = debtor_segments(spark, write_book(tmp_path, accounts=accounts))
    assert rows(segmented, "repaid_share", "segment") == [(0.0, 0)] * 7


def test_forecast_beats_previous_month_mean_baseline(spark, data_dir):
    book = str(data_dir / "sf0.1")
    may_forecast = cash_forecast(spark, book)
    actuals_sql = """SELECT cash_date, sum(amount) FROM clean_cash
        WHERE strftime(cash_date, '%Y-%m') = '2026-05' GROUP BY ALL"""
    assert_same_rows(
        may_forecast.drop("forecast_cash"), fetch_sql_rows(book, actuals_sql)
    )
    april_mean_sql = """SELECT sum(amount) / 30 FROM clean_cash
        WHERE strftime(cash_date, '%Y-%m') = '2026-04' AND landed_date < '2026-05-01'"""
    actuals, forecast = np.array(
        rows(may_forecast, "actual_cash", "forecast_cash"), dtype=float
    ).T
    assert forecast.sum() == pytest.approx(actuals.sum(), rel=0.1)
    assert (
        abs(actuals - forecast).sum()
        < 0.6 * abs(actuals - fetch_sql_rows(book, april_mean_sql)[0][0]).sum()
    )


def test_forecast_captures_day_of_month_seasonality_and_is_non_negative():
    days = [MAY_1 - timedelta(days_ago) for days_ago in range(364, 0, -1)]
    forecast = forecast_series(
        np.array([300.0 if day.day == 20 else 100.0 for day in days]), MAY_1, 31
    )
    assert forecast[19] > 250 and np.delete(forecast, 19) == pytest.approx(
        100, rel=0.05
    )
    assert forecast_series(np.linspace(1000, 0, 90), MAY_1, 31).min() >= 0
    assert forecast_series(np.array([5.0]), MAY_1, 31) == pytest.approx(5)


def test_forecast_uses_history_older_than_one_year(spark, tmp_path):
    days = [date(2025, 4, 1) - timedelta(days_ago) for days_ago in range(200)]
    book = write_book(
        tmp_path,
        accounts=table("account_id original_balance", ("A", 1)),
        payments=table(
            "account_id amount payment_date landed_date",
            *(("A", 1000, day, day) for day in days),
        ),
    )
    assert all(
        0 < cash < 1000 for (cash,) in rows(cash_forecast(spark, book), "forecast_cash")
    )


def test_uplift_includes_late_settlements_and_counts_excluded_accounts(spark, tmp_path):
    names = ["late", "also undated", "undated", "too recent", "unsettled"]
    account_rows = [
        *((name, 1000, "2023-01-01") for name in names),
        ("no match", 1000, "2000-01-01"),
    ]
    book = write_book(
        tmp_path,
        accounts=table("account_id original_balance placement_date", *account_rows),
        payments=table(
            "account_id amount payment_date", ("unsettled", 150, "2024-09-01")
        ),
        settlements=table(
            "account_id settled_amount discount_pct settlement_date",
            ("late", 500, 0.5, "2024-08-01"),
            ("also undated", 300, 0.5, "2024-08-01"),
            ("also undated", 1, 0.9, None),
            ("undated", 1, 0.5, None),
            ("too recent", 1, 0.5, "2026-04-01"),
            ("no match", 1, 0.5, "2024-08-01"),
        ),
    )
    columns = "discount_band settled_accounts studied_accounts not_studied actual_cash extra_per_account"
    # Three control accounts of the same age stayed unsettled for the full horizon and paid 50 on average.
    assert_same_rows(
        settlement_uplift(spark, book).select(*columns.split()),
        [("30-50%", 5, 2, 3, 800, 350.0)],
    )


def test_uplift_corrects_for_selection_bias(spark, tmp_path):
    # The true uplift is always 100, but settlements are mostly offered to low-paying accounts.
    groups = [
        ("good", 600, False, 90),
        ("good", 700, True, 10),
        ("poor", 100, False, 20),
        ("poor", 200, True, 80),
    ]
    accounts, payments, settlements = [], [], []
    for creditor, cash, is_settled, count in groups:
        for i in range(count):
            account = {"account_id": f"{cash}-{i}"}
            accounts.append(
                account
                | {
                    "original_creditor": creditor,
                    "original_balance": 1000,
                    "placement_date": "2024-03-01",
                }
            )
            if is_settled:
                settlements.append(
                    account
                    | {
                        "settled_amount": cash,
                        "settlement_date": "2024-04-01",
                        "discount_pct": 0.4,
                    }
                )
            else:
                payments.append(
                    account | {"amount": cash, "payment_date": "2024-08-01"}
                )
    book = write_book(
        tmp_path, accounts=accounts, payments=payments, settlements=settlements
    )
    actual = settlement_uplift(spark, book).select(
        "discount_band", "settled_accounts", "closely_matched", "extra_per_account"
    )
    assert_same_rows(actual, [("30-50%", 90, 90, 100.0)])


def test_recommends_best_segment_channel_for_new_accounts(spark, tmp_path):
    best_channels = {"18-25": "chat", "65+": "call"}
    accounts = []
    contacts = []
    promises = []
    payments = []
    for age_band, best_channel in best_channels.items():
        for i in range(61):
            account = {"account_id": f"{age_band}/{i}"}
            accounts.append(
                account
                | {
                    "debtor_id": age_band,
                    "original_balance": 500,
                    "status": "settled" if i else "active",
                }
            )
            for month, channel in enumerate(
                best_channels.values() if i else [], start=1
            ):
                day = date(2026, month, 1)
                contacts.append(
                    account
                    | {
                        "activity_date": day,
                        "channel": channel,
                        "outcome": "promise_to_pay",
                    }
                )
                promises.append(
                    account
                    | {"created_date": day, "promised_date": day, "promised_amount": 50}
                )
                payments.append(
                    account
                    | {
                        "payment_date": day,
                        "amount": 50 if channel == best_channel else 5,
                    }
                )
    book = write_book(
        tmp_path,
        debtors=[
            {"debtor_id": age_band, "age_band": age_band} for age_band in best_channels
        ],
        accounts=accounts,
        collection_activities=contacts,
        ptps=promises,
        payments=payments,
    )
    assert dict(rows(next_best_channel(spark, book), "account_id", "channel")) == {
        "18-25/0": "chat",
        "65+/0": "call",
    }


def test_recommends_rare_channel_only_with_sufficient_sample_size(spark, tmp_path):
    channel_stats = {"call": (8000, 400), "visit": (40, 20), "cal": (1, 1)}
    day = date(2026, 1, 1)
    contacts = []
    promises = []
    payments = []
    for channel, (attempts, successes) in channel_stats.items():
        for i in range(attempts):
            account = {"account_id": f"{channel}/{min(i, successes)}"}
            contacts.append(
                account
                | {
                    "activity_date": day,
                    "channel": channel,
                    "outcome": "promise_to_pay",
                }
            )
            if i < successes:
                promises.append(
                    account
                    | {"created_date": day, "promised_date": day, "promised_amount": 5}
                )
                payments.append(account | {"payment_date": day, "amount": 5})
    ids = {"new", *(contact["account_id"] for contact in contacts)}
    accounts = table(
        "account_id original_balance status",
        *((account_id, 9, "active") for account_id in ids),
    )
    book = write_book(
        tmp_path,
        accounts=accounts,
        collection_activities=contacts,
        ptps=promises,
        payments=payments,
    )
    assert (
        dict(rows(next_best_channel(spark, book), "account_id", "channel"))["new"]
        == "visit"
    )


def test_recommends_untried_channel_when_top_channel_fails_for_segment(spark, tmp_path):
    channel_stats = {
        ("65+", "call"): (400, 300),
        ("65+", "sms"): (400, 120),
        ("18-25", "call"): (500, 0),
    }
    day = date(2026, 1, 1)
    contacts = []
    promises = []
    payments = []
    debtor_by_account = {"old": "65+", "young": "18-25"}
    for (age_band, channel), (attempts, successes) in channel_stats.items():
        for i in range(attempts):
            account = {"account_id": f"{age_band}/{channel}/{i}"}
            debtor_by_account[account["account_id"]] = age_band
            contacts.append(
                account
                | {
                    "activity_date": day,
                    "channel": channel,
                    "outcome": "promise_to_pay",
                }
            )
            if i < successes:
                promises.append(
                    account
                    | {"created_date": day, "promised_date": day, "promised_amount": 5}
                )
                payments.append(account | {"payment_date": day, "amount": 5})
    accounts = [
        (account_id, debtor_id, 9, "active")
        for account_id, debtor_id in debtor_by_account.items()
    ]
    book = write_book(
        tmp_path,
        debtors=[
            {"debtor_id": age_band, "age_band": age_band}
            for age_band in ("65+", "18-25")
        ],
        accounts=table("account_id debtor_id original_balance status", *accounts),
        collection_activities=contacts,
        ptps=promises,
        payments=payments,
    )
    recommendations = dict(
        rows(next_best_channel(spark, book), "account_id", "channel")
    )
    assert (recommendations["old"], recommendations["young"]) == ("call", "sms")


def test_recommended_channel_has_higher_holdout_success_rate(spark, sample):
    book = open_book(spark, sample)
    cutoff = date(2025, 10, 1)
    keys = ["account_id", "channel"]
    train, overall = (
        compute_channel_stats(book, day).toPandas().set_index(keys)
        for day in (cutoff, MAY_1)
    )
    holdout = overall.sub(train, fill_value=0).reset_index()
    recommendations = dict(rows(next_best_channel(spark, sample, as_of=cutoff), *keys))
    # Exclude the suspense account: its attempts have no debtor and would dominate either comparison group.
    holdout = holdout[holdout.account_id.isin(recommendations.keys() - {"ACC00000001"})]
    totals = holdout.groupby(
        holdout.channel == holdout.account_id.map(recommendations)
    )[["wins", "attempts"]].sum()
    rates = totals.wins / totals.attempts
    standard_error = np.sqrt((rates * (1 - rates) / totals.attempts).sum())
    assert rates[True] - rates[False] > 2 * standard_error


def test_every_open_account_gets_one_recommendation(
    large_spark, hostile_book, every_row_sampled
):
    actual = rows(
        next_best_channel(large_spark, hostile_book),
        "account_id",
        "kept_promise_chance",
    )
    open_ids = fetch_sql_rows(
        hostile_book,
        "SELECT account_id FROM open_accounts WHERE account_id IS NOT NULL",
    )
    assert_same_rows([row[:1] for row in actual], open_ids)
    assert all(0 <= probability <= 1 for _, probability in actual)
