"""Identifier quality checks: duplicate accounts, malformed business keys and linked debtor ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.keys import ACCOUNT_KEY, normalize_key
from duebook.functions.money import money_sum, amount_or_zero
from duebook.operators.components import connected_components
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.schemas import ACCOUNT_UPDATES, ACCOUNTS
from duebook.sources.book import open_book
from duebook.sources.scratch import materialize


def duplicate_account_conflicts(spark: SparkSession, book_dir: str) -> DataFrame:
    """Summarize each duplicate account id's conflicting versions and the balance that Silver drops."""
    is_valid = F.col("original_balance") > 0
    versions = (
        open_book(spark, book_dir)
        .raw(ACCOUNTS)
        .filter(F.col("account_id").isNotNull())
        .groupBy(*(field.name for field in ACCOUNTS.business_fields))
        .agg(F.count("*").alias("copies"), F.min("src_order").alias("first_order"))
        .withColumn("valid_order", F.when(is_valid, F.col("first_order")))
    )
    valid_balance = money_sum(
        F.col("original_balance") * F.col("copies"), where=is_valid
    )
    return (
        versions.groupBy("account_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.when(is_valid, F.col("copies")).otherwise(0)).alias("valid_rows"),
            F.min("valid_order").alias("kept_src_order"),
            F.count("*").alias("versions"),
            F.count_distinct("debtor_id").alias("debtors"),
            amount_or_zero(
                valid_balance - F.min_by("original_balance", "valid_order")
            ).alias("dropped_balance"),
        )
        .filter(F.col("raw_rows") > 1)
    )


def business_key_repair(spark: SparkSession, book_dir: str) -> DataFrame:
    """Normalize each invalid account id in the fact feeds, and flag whether it then matches a valid id."""
    book = open_book(spark, book_dir)
    invalid_ids = (
        book.raw_fact_index()
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("fact_rows"))
        .join(book.account_ids.distinct(), "account_id", "left_anti")
        .withColumn("repaired_id", normalize_key(F.col("account_id"), ACCOUNT_KEY))
    )
    valid_ids = book.account_ids.distinct().select(
        F.col("account_id").alias("valid_id")
    )
    # Fall back to the original id, which never matches. Null join keys would all skew into one task.
    join_key = F.coalesce("repaired_id", "account_id")
    return invalid_ids.join(valid_ids, join_key == F.col("valid_id"), "left").select(
        *invalid_ids.columns, F.col("valid_id").isNotNull().alias("resolves")
    )


def linked_debtor_groups(spark: SparkSession, book_dir: str) -> DataFrame:
    """Find connected components of debtor ids linked by shared account ids in any extract.

    Each group is identified by its smallest debtor id. Debtors who share no account are excluded.
    """
    book = open_book(spark, book_dir)
    account_debtors = union_by_name(
        book.raw(feed).select("account_id", "debtor_id").dropna()
        for feed in (ACCOUNTS, ACCOUNT_UPDATES)
    )
    # Linking each debtor to the account's smallest debtor id gives the same components as all pairs.
    shared_accounts = materialize(
        account_debtors.groupBy("account_id")
        .agg(
            F.min("debtor_id").alias("first_holder"),
            F.max("debtor_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") != F.col("last_holder"))
        .drop("last_holder")
    )
    edges = lookup_join(account_debtors, shared_accounts, ["account_id"])
    components = connected_components(edges, "debtor_id", "first_holder")
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(components, component_sizes, ["component"]).select(
        F.col("node").alias("debtor_id"),
        F.col("component").alias("group_id"),
        "group_size",
    )
