"""Likelihood that a member redeems points in the next month.

Ledger rows are rolled up per (member, month). Each month's roll-up feeds the
member's snapshots of that month and the two following ones (a bounded
explode, no member-by-month grid), giving three-month features at every
month end where the member was recently active: entries, points earned and
redeemed, redemptions, months since the last activity, the running balance
and redemptions to date. The label of a snapshot is whether the member
redeemed in the month after it.

A logistic regression (Spark ML, distributed training) is fitted on all
labelled snapshots but the latest one, which is held out to measure the area
under the ROC curve; every member is then scored at the latest month, with
zero recent activity for members who had none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 3
FEATURES = (
    "entries_3m", "earned_3m", "redeemed_3m", "redemptions_3m", "active_this_month",
    "months_since_active", "balance", "redemptions_to_date",
)


@dataclass
class PropensityModel:
    model: PipelineModel
    holdout_auc: float | None
    last_month: int


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_activity(transactions: DataFrame) -> DataFrame:
    p = F.col("points_added")
    monthly = (
        transactions.where(F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("member_id", _month_index(F.col("transaction_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(F.when(p > 0, p).otherwise(0)).alias("earned"),
            F.sum(F.when(p < 0, -p).otherwise(0)).alias("redeemed"),
            F.sum(F.when(p < 0, 1).otherwise(0)).alias("redemptions"),
            F.sum(p).alias("net"),
        )
    )
    # A member's months are few (the ledger's span in months), so this window stays small per member.
    to_date = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("net").over(to_date)).withColumn(
        "redemptions_to_date", F.sum("redemptions").over(to_date)
    )


def snapshots(monthly: DataFrame) -> DataFrame:
    """Features per (member, snapshot month) from the three months up to the snapshot."""
    spread = monthly.select("*", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("lag")).withColumn(
        "snapshot", F.col("month") + F.col("lag")
    )
    feats = spread.groupBy("member_id", "snapshot").agg(
        F.sum("entries").cast("double").alias("entries_3m"),
        F.sum("earned").cast("double").alias("earned_3m"),
        F.sum("redeemed").cast("double").alias("redeemed_3m"),
        F.sum("redemptions").cast("double").alias("redemptions_3m"),
        F.max(F.when(F.col("lag") == 0, 1.0).otherwise(0.0)).alias("active_this_month"),
        F.min("lag").cast("double").alias("months_since_active"),
        F.max_by("balance", "month").cast("double").alias("balance"),
        F.max_by("redemptions_to_date", "month").cast("double").alias("redemptions_to_date"),
    )
    nxt = monthly.select(
        "member_id", (F.col("month") - 1).alias("snapshot"), (F.col("redemptions") > 0).cast("double").alias("_next")
    )
    return feats.join(nxt, ["member_id", "snapshot"], "left").withColumn("label", F.coalesce("_next", F.lit(0.0))).drop("_next")


def fit(transactions: DataFrame) -> tuple[PropensityModel, DataFrame, DataFrame] | None:
    """The model with the tables it was fitted on; None if the ledger has too few months to learn from."""
    monthly = monthly_activity(transactions).checkpoint(eager=True)
    snaps = snapshots(monthly).checkpoint(eager=True)
    last = monthly.agg(F.max("month")).first()[0]
    if last is None or snaps.where(F.col("snapshot") < last - 1).isEmpty():
        return None
    labelled = snaps.where(F.col("snapshot") < F.lit(last))
    train = labelled.where(F.col("snapshot") < F.lit(last - 1))
    holdout = labelled.where(F.col("snapshot") == F.lit(last - 1))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = None
    if holdout.limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(holdout))
    return PropensityModel(model, auc, last), monthly, snaps


def redemption_propensity(members: DataFrame, transactions: DataFrame) -> DataFrame:
    """Score every member: probability of a redemption in the month after the ledger's last month.

    Where the ledger holds too little to learn from, every member has a null score.
    """
    learnt = fit(transactions)
    if learnt is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("score", "holdout_auc", *FEATURES)]
        return members.select("member_id", F.lit(None).cast("date").alias("as_of_month"), *unknown)
    fitted, monthly, snaps = learnt
    last = fitted.last_month
    latest = snaps.where(F.col("snapshot") == F.lit(last)).drop("label", "snapshot")
    history = monthly.groupBy("member_id").agg(
        F.max_by("balance", "month").cast("double").alias("_balance"),
        F.max_by("redemptions_to_date", "month").cast("double").alias("_redemptions"),
    )
    everyone = members.select("member_id").join(latest, "member_id", "left").join(history, "member_id", "left")
    filled = everyone.select(
        "member_id",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES[:5]],
        F.coalesce(F.col("months_since_active"), F.lit(float(HORIZON))).alias("months_since_active"),
        F.coalesce(F.col("balance"), F.col("_balance"), F.lit(0.0)).alias("balance"),
        F.coalesce(F.col("redemptions_to_date"), F.col("_redemptions"), F.lit(0.0)).alias("redemptions_to_date"),
    )
    scored = fitted.model.transform(filled)
    as_of = F.make_date(F.lit(last // 12), F.lit(last % 12 + 1), F.lit(1))
    return scored.select(
        "member_id",
        as_of.alias("as_of_month"),
        F.round(vector_to_array("probability")[1], 6).alias("score"),
        F.lit(fitted.holdout_auc).cast("double").alias("holdout_auc"),
        *FEATURES,
    )
