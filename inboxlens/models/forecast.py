"""Forecasts: which campaigns will succeed, and which recipients will click.

Unlike the fitted success model, whose engagement features contain the outcome,
these use only what is known before the time that they forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.dates import month_index, ntz
from inboxlens.functions.metrics import CLICK, OPEN
from inboxlens.models.logit import LogitFit, LogitFitError, fit_logit
from inboxlens.session import written

#: Calendar months before the send month in which a click makes a person count.
CLICK_MONTHS = 4
OUTLOOK_TERMS = ("list_rate", "clickers")
STATUSES = ("sent", "schedule")


def campaign_outlook(campaigns: DataFrame, activity: DataFrame, months: int = CLICK_MONTHS) -> DataFrame:
    """What is known about each sent or scheduled campaign before its send month.

    ``list_rate`` is the mean reported click rate of the list's campaigns of earlier
    months, ``clickers`` the people who clicked any of its mail in the ``months``
    before.  A person's click counts for the months after it up to their next click
    month, which then takes over: so each person counts once, without a range join.
    """
    known = (campaigns.where(F.col("status").isin(*STATUSES) & F.col("send_time").isNotNull() & F.col("recipients_list_id").isNotNull())
             .groupBy("id").agg(*[F.first(c).alias(c) for c in ("recipients_list_id", "send_time", "report_summary_click_rate")])
             .withColumn("at", month_index("send_time")))
    earlier = Window.partitionBy("recipients_list_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rates = known.groupBy("recipients_list_id", "at").agg(
        F.sum("report_summary_click_rate").alias("total"), F.count("report_summary_click_rate").alias("n"))
    rates = rates.select("recipients_list_id", "at", F.try_divide(F.sum("total").over(earlier), F.sum("n").over(earlier)).alias("list_rate"))

    clicks = (activity.where((F.col("action") == CLICK) & F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("list_id", "email_id", month_index("timestamp").alias("clicked")).distinct())
    following = F.lead("clicked").over(Window.partitionBy("list_id", "email_id").orderBy("clicked"))
    until = F.least(F.col("clicked") + months, F.coalesce("following", F.col("clicked") + months))
    counted = (clicks.withColumn("following", following).select("list_id", F.explode(F.sequence(F.col("clicked") + 1, until)).alias("month"))
               .groupBy("list_id", "month").agg(F.count(F.lit(1)).alias("clickers")))
    return (known.join(rates, ["recipients_list_id", "at"])
            .join(counted, (F.col("recipients_list_id") == F.col("list_id")) & (F.col("at") == F.col("month")), "left")
            .select("id", "recipients_list_id", "send_time", "report_summary_click_rate", "list_rate", F.coalesce("clickers", F.lit(0)).alias("clickers")))


def _probability(fit: LogitFit) -> Column:
    """The fitted probability from the terms' columns."""
    odds = sum((F.lit(float(c)) * F.col(t) for c, t in zip(fit.model.coefficients, fit.kept)), F.lit(float(fit.model.intercept)))
    return 1 / (1 + F.exp(-odds))


def forecast_success(outlook: DataFrame, cutoff, excluded_lists, threshold: float) -> DataFrame:
    """``id, list_rate, clickers, probability`` of success for each campaign sent or scheduled from ``cutoff`` on.

    The model learns from earlier campaigns.  The probability is NULL without a
    ``list_rate``, and where the model has no unique finite estimate.
    """
    past = (outlook.where((F.col("send_time") < ntz(cutoff)) & ~F.col("recipients_list_id").isin(*excluded_lists)
                          & F.col("report_summary_click_rate").isNotNull())
            .withColumn("success", (F.col("report_summary_click_rate") > threshold).cast("int")))
    try:
        fit = fit_logit(past, OUTLOOK_TERMS)
        probability = F.lit(None) if fit.dropped else F.when(F.col("list_rate").isNotNull(), _probability(fit))
    except LogitFitError:
        probability = F.lit(None)
    return outlook.where(F.col("send_time") >= ntz(cutoff)).select("id", "list_rate", "clickers", probability.cast("double").alias("probability"))


BEHAVIOUR = ("mails", "recent_mails", "opened", "recent_opened", "clicked", "recent_clicked", "click_months", "click_share", "recent_share",
             "click_recency", "open_recency", "tenure")


def recipient_behaviour(sends: DataFrame, activity: DataFrame, cutoff, months: int = CLICK_MONTHS) -> DataFrame:
    """One row per person who got mail before ``cutoff``, with what they did until then; rows from then on play no part."""
    end = ntz(cutoff)
    mails = sends.where(F.col("delivered_at") < end).select("email_id", "campaign_id", F.lit("mail").alias("kind"), F.col("delivered_at").alias("at"))
    acts = (activity.where((F.col("timestamp") < end) & F.col("action").isin(OPEN, CLICK) & F.col("email_id").isNotNull())
            .select("email_id", "campaign_id", F.col("action").alias("kind"), F.col("timestamp").alias("at")))
    # One row per person, campaign and kind first: a very active person's rows meet in no single task.
    events = mails.unionByName(acts).groupBy("email_id", "campaign_id", "kind").agg(F.max("at").alias("at"))
    age = month_index(end) - month_index("at")

    def of(kind: str, value: Column = F.lit(1)) -> Column:
        return F.when(F.col("kind") == kind, value)

    recent = age <= months
    people = events.groupBy("email_id").agg(
        F.count(of("mail")).alias("mails"), F.count(of("mail", F.when(recent, 1))).alias("recent_mails"),
        F.count(of(OPEN)).alias("opened"), F.count(of(OPEN, F.when(recent, 1))).alias("recent_opened"),
        F.count(of(CLICK)).alias("clicked"), F.count(of(CLICK, F.when(recent, 1))).alias("recent_clicked"),
        F.size(F.collect_set(of(CLICK, age))).alias("click_months"),
        F.min(of(CLICK, age)).alias("last_click"), F.min(of(OPEN, age)).alias("last_open"), F.max(of("mail", age)).alias("first_mail"))
    fresh = lambda last: F.when(F.col(last).isNull(), 0).otherwise(1 / (1 + F.col(last)))
    return people.where("mails > 0").select(
        "email_id", *[F.log1p(c).alias(c) for c in BEHAVIOUR[:7]],
        (F.col("clicked") / (F.col("mails") + 2)).alias("click_share"), (F.col("recent_clicked") / (F.col("recent_mails") + 2)).alias("recent_share"),
        fresh("last_click").alias("click_recency"), fresh("last_open").alias("open_recency"), F.log1p("first_mail").alias("tenure"))


def clickers_between(activity: DataFrame, start: Column, end: Column) -> DataFrame:
    """Distinct people with a click from ``start`` to before ``end``."""
    return activity.where((F.col("action") == CLICK) & (F.col("timestamp") >= start) & (F.col("timestamp") < end)).select("email_id").distinct()


def predict_clickers(sends: DataFrame, activity: DataFrame, cutoff, months: int = CLICK_MONTHS) -> DataFrame:
    """``email_id`` and the ``probability`` that the person clicks anything in the ``months`` after ``cutoff``.

    The model learns how behaviour up to ``months`` before the cutoff went with clicks
    in the months since.  Without anyone to learn from, everyone gets 0.5.
    """
    end = ntz(cutoff)
    before = F.add_months(end, -months).cast("timestamp_ntz")
    clicked = clickers_between(activity, before, end).select(F.col("email_id").alias("clicker"))
    past = recipient_behaviour(sends, activity, before, months)
    past = past.join(clicked, past.email_id == clicked.clicker, "left").withColumn("label", F.col("clicker").isNotNull().cast("double"))
    now = recipient_behaviour(sends, activity, end, months)
    past = written(past)
    if past.isEmpty():
        return now.select("email_id", F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol="raw")
    past = vectors.transform(past)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True).fit(past)
    model = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=1e-3, standardization=False).fit(scaler.transform(past))
    scored = model.transform(scaler.transform(vectors.transform(now)))
    return scored.select("email_id", vector_to_array("probability")[1].alias("probability"))
