"""Batch jobs over a folder holding ``email_activity``, ``email_campaigns`` and ``email_lists``.

Every job has the signature ``job(spark, data_dir, **params)`` and returns a
DataFrame.  Reports are lazy; jobs that write tables, and those that return single
activity rows, run Spark work when called.  Parameters have defaults (cohort cutoffs 2016-10-01 and
2016-09-01, a 4-month engagement window, send cutoff 2016-12-01, excluded list
``d4e73a4b06``, success above a 7% click rate) and can be overridden per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.operators import (audience, cleaning, cohorts, deliveries, engagement, erasure, features, frequency, funnel,
                                 lists, membership, quality, responses)
from inboxlens.schemas import ACTIVITY, CAMPAIGNS, MEMBERS
from inboxlens.session import fresh_work_dir
from inboxlens.sources import read_email_tables, read_sends, register_views, table_path, write_typed_tables

FUNNEL_COHORT_SINCE = "2016-10-01 00:00:00"
FREQUENCY_COHORT_SINCE = "2016-09-01 00:00:00"


def _tables(spark: SparkSession, data_dir: str):
    return read_email_tables(spark, data_dir)


# --- loading and data quality -------------------------------------------------------------

def load_email_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three tables with declared types to ``out_dir`` and report rows read and written.

    Without ``out_dir`` a fresh folder below ``spark.checkpoint.dir`` is used.
    """
    return write_typed_tables(spark, data_dir, out_dir or fresh_work_dir(spark, "typed-tables"))


def clean_email_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three tables without repeated rows, old member snapshots and unusable activity; report the rows.

    Unusable activity, without a person or a time, gets a table of its own.  Without
    ``out_dir`` a fresh folder below ``spark.checkpoint.dir`` is used.
    """
    t = _tables(spark, data_dir)
    return cleaning.clean_tables({ACTIVITY: t.activity, CAMPAIGNS: t.campaigns, MEMBERS: t.members},
                                 out_dir or fresh_work_dir(spark, "clean-tables"))


def erase_people(spark: SparkSession, data_dir: str, ids: DataFrame | None = None, addresses: DataFrame | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Write members, activity and deliveries without the people who ask to be forgotten; report the rows.

    ``ids`` and ``addresses`` hold the requests in one column each.  Without either, they
    are those of everyone who unsubscribed.  The tables go to ``out_dir``, or to a fresh
    folder below ``spark.checkpoint.dir``; the source tables stay as they are.
    """
    out_dir = out_dir or fresh_work_dir(spark, "erased-people")
    gone = spark.read.parquet(table_path(data_dir, MEMBERS)).where(f"status = '{responses.UNSUBSCRIBED}'")
    if ids is None and addresses is None:
        ids, addresses = gone.select("id"), gone.select("email_address")
    nobody = spark.createDataFrame([], "value string")
    report = []
    for name, person in erasure.PERSON_COLUMNS.items():
        source = spark.read.parquet(table_path(data_dir, name))
        erasure.without_people(source, person, nobody if ids is None else ids, nobody if addresses is None else addresses).write.parquet(
            table_path(out_dir, name))
        read, kept = source.count(), spark.read.parquet(table_path(out_dir, name)).count()
        report.append((name, read, read - kept, kept))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_erased bigint, rows_written bigint")


def run_sql(spark: SparkSession, data_dir: str, text: str, params: dict | None = None) -> DataFrame:
    """Run a SQL statement over the three typed tables, exposed as views under their own names.

    Values are bound to named ``:markers`` in ``text`` through ``params``, e.g.
    ``run_sql(spark, d, "SELECT ... WHERE timestamp > :since", {"since": ts})``.
    """
    register_views(_tables(spark, data_dir))
    return spark.sql(text, args=params or None)


def activity_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of email_activity over its seven columns."""
    return quality.activity_duplicates(_tables(spark, data_dir).activity)


def campaign_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of email_campaigns over its twelve checked columns."""
    return quality.campaign_duplicates(_tables(spark, data_dir).campaigns)


def member_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of email_lists over its thirteen checked columns."""
    return quality.member_duplicates(_tables(spark, data_dir).members)


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose activity carries more than one spelling of their address."""
    return quality.address_variants(_tables(spark, data_dir).activity)


def unknown_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign ids with activity but no row in email_campaigns."""
    t = _tables(spark, data_dir)
    return quality.unknown_campaigns(t.activity, t.campaigns)


# --- cohorts and funnels --------------------------------------------------------------------

def active_cohort(spark: SparkSession, data_dir: str, since=FUNNEL_COHORT_SINCE) -> DataFrame:
    """People with any action strictly after ``since``."""
    return cohorts.active_cohort(_tables(spark, data_dir).activity, since)


def person_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last action, rows by action, campaigns and active months per person."""
    return cohorts.person_activity_summary(_tables(spark, data_dir).activity)


def cohort_activity(spark: SparkSession, data_dir: str, since=FUNNEL_COHORT_SINCE) -> DataFrame:
    """Whole activity history of the active cohort."""
    return cohorts.cohort_activity(_tables(spark, data_dir).activity, since)


def unique_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct openers, clickers and hard bouncers per campaign as a long table."""
    return funnel.unique_actors(_tables(spark, data_dir).activity)


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct openers, clickers, hard bouncers and click-to-open per opened campaign."""
    return funnel.campaign_funnel(_tables(spark, data_dir).activity)


def active_campaign_funnel(spark: SparkSession, data_dir: str, since=FUNNEL_COHORT_SINCE) -> DataFrame:
    """The campaign funnel among people active after ``since``."""
    return funnel.active_campaign_funnel(_tables(spark, data_dir).activity, since)


def funnel_cohort_comparison(spark: SparkSession, data_dir: str, since=FUNNEL_COHORT_SINCE) -> DataFrame:
    """Funnel over everyone beside the funnel over the active cohort."""
    return funnel.funnel_cohort_comparison(_tables(spark, data_dir).activity, since)


def bounce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rows per campaign."""
    return funnel.bounce_events(_tables(spark, data_dir).activity)


def bounces_vs_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported click rate beside bounce rows per known campaign."""
    t = _tables(spark, data_dir)
    return funnel.bounces_vs_click_rate(t.campaigns, t.activity)


def campaign_funnel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign funnel with approximate distinct counts."""
    return funnel.campaign_funnel_approx(_tables(spark, data_dir).activity)


def list_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per mailing list."""
    return funnel.list_funnel(_tables(spark, data_dir).activity)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported unique opens and click rate beside activity's distinct openers and clickers."""
    t = _tables(spark, data_dir)
    return funnel.report_reconciliation(t.campaigns, t.activity)


def list_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people, openers and clickers per list."""
    return funnel.list_reach_approx(_tables(spark, data_dir).activity)


# --- campaign frequency ---------------------------------------------------------------------

def monthly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows per person and month."""
    return frequency.monthly_clicks(_tables(spark, data_dir).activity)


def monthly_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct campaigns acted on per person and month."""
    return frequency.monthly_campaigns(_tables(spark, data_dir).activity)


def recipient_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns and clicks per person-month."""
    return frequency.recipient_months(_tables(spark, data_dir).activity)


def clicks_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clicks per person-month by campaigns acted on."""
    return frequency.clicks_by_frequency(_tables(spark, data_dir).activity)


def active_recipient_months(spark: SparkSession, data_dir: str, since=FREQUENCY_COHORT_SINCE) -> DataFrame:
    """Person-months of people active after ``since``."""
    return frequency.active_recipient_months(_tables(spark, data_dir).activity, since)


def active_clicks_by_frequency(spark: SparkSession, data_dir: str, since=FREQUENCY_COHORT_SINCE) -> DataFrame:
    """The frequency curve of people active after ``since``."""
    return frequency.active_clicks_by_frequency(_tables(spark, data_dir).activity, since)


def compare_frequency(spark: SparkSession, data_dir: str, since=FREQUENCY_COHORT_SINCE) -> DataFrame:
    """Both frequency curves side by side."""
    return frequency.compare_frequency(_tables(spark, data_dir).activity, since)


# --- engagement -----------------------------------------------------------------------------

def person_last_click_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest month with a click."""
    return engagement.person_last_click_month(_tables(spark, data_dir).activity)


def campaign_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of known campaigns with send time and target list."""
    t = _tables(spark, data_dir)
    return engagement.campaign_activity(t.activity, t.campaigns)


def engaged_activity(spark: SparkSession, data_dir: str, months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Activity on known campaigns by people engaged for them."""
    t = _tables(spark, data_dir)
    return engagement.engaged_activity(t.activity, t.campaigns, months)


def engaged_audience_size(spark: SparkSession, data_dir: str,
                          months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Engaged people per known sent campaign."""
    t = _tables(spark, data_dir)
    return engagement.engaged_audience_size(t.activity, t.campaigns, months)


def response_latency(spark: SparkSession, data_dir: str, late_hours: float = 24 * 30) -> DataFrame:
    """Hours from send to each person's first open and first click, per known sent campaign."""
    t = _tables(spark, data_dir)
    return engagement.response_latency(t.activity, t.campaigns, late_hours)


def known_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clickers and openers per known campaign."""
    t = _tables(spark, data_dir)
    return engagement.known_campaign_reach(t.activity, t.campaigns)


def engaged_campaign_reach(spark: SparkSession, data_dir: str,
                           months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Engaged clickers and openers per known campaign."""
    t = _tables(spark, data_dir)
    return engagement.engaged_campaign_reach(t.activity, t.campaigns, months)


def campaign_cadence(spark: SparkSession, data_dir: str, months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Campaigns sent and mean engaged clickers per campaign, per list and send month."""
    t = _tables(spark, data_dir)
    return engagement.campaign_cadence(t.activity, t.campaigns, months)


def engaged_reach_sweep(spark: SparkSession, data_dir: str, max_months: int = 12) -> DataFrame:
    """Engaged reach per known campaign for windows 1 to ``max_months``."""
    t = _tables(spark, data_dir)
    return engagement.engaged_reach_sweep(t.activity, t.campaigns, max_months)


def engagement_gap(spark: SparkSession, data_dir: str, months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Overall minus engaged click-to-open per known campaign."""
    t = _tables(spark, data_dir)
    return engagement.engagement_gap(t.activity, t.campaigns, months)


def gap_histogram(spark: SparkSession, data_dir: str, bins: int = 10,
                  months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Equal-width histogram of the engagement gap."""
    return engagement.gap_histogram(engagement_gap(spark, data_dir, months), bins)


def gap_quantiles_approx(spark: SparkSession, data_dir: str,
                         months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Approximate deciles of the engagement gap."""
    return engagement.gap_quantiles_approx(engagement_gap(spark, data_dir, months))


def campaign_scorecard(spark: SparkSession, data_dir: str, months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Reach, bounces, engaged reach and gap per known campaign."""
    t = _tables(spark, data_dir)
    return engagement.campaign_scorecard(t.activity, t.campaigns, months)


# --- lists ----------------------------------------------------------------------------------

def list_member_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean member click and open rates per list."""
    return lists.member_rates(_tables(spark, data_dir).members)


def member_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest snapshot of each member of each list."""
    return lists.member_current_state(_tables(spark, data_dir).members)


def list_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists ranked by mean member click and open rate."""
    return lists.list_rate_ranking(_tables(spark, data_dir).members)


def list_campaign_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reported campaign click rate per target list."""
    return lists.list_campaign_click_rate(_tables(spark, data_dir).campaigns)


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed and unsubscribed members per list and month."""
    return lists.monthly_status_counts(_tables(spark, data_dir).members)


def list_net_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net monthly change per list."""
    return lists.list_net_growth(_tables(spark, data_dir).members)


def list_growth_calendar(spark: SparkSession, data_dir: str, first_month: str = "2015-09",
                         last_month: str = "2017-03") -> DataFrame:
    """Net growth per list for every month of a fixed range."""
    return lists.list_growth_calendar(_tables(spark, data_dir).members, first_month, last_month)


def list_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member and campaign figures per list."""
    t = _tables(spark, data_dir)
    return lists.list_scorecard(t.members, t.campaigns)


def campaign_list_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's list member rates."""
    t = _tables(spark, data_dir)
    return lists.campaign_list_rates(t.campaigns, t.members)


def campaign_list_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sent campaign's list growth in the send month and the next two."""
    t = _tables(spark, data_dir)
    return lists.campaign_list_growth(t.campaigns, t.members)


# --- modelling table ------------------------------------------------------------------------

def eligible_campaigns(spark: SparkSession, data_dir: str, cutoff=features.SEND_CUTOFF,
                       excluded_lists=features.EXCLUDED_LISTS) -> DataFrame:
    """The modelling population."""
    eligible = features.eligible_campaigns(_tables(spark, data_dir).campaigns, cutoff, excluded_lists)
    return eligible.select("id", "recipients_list_id", "send_time")


def success_by_send_month(spark: SparkSession, data_dir: str, cutoff=features.SEND_CUTOFF,
                          excluded_lists=features.EXCLUDED_LISTS,
                          threshold: float = features.SUCCESS_THRESHOLD) -> DataFrame:
    """Eligible campaigns, successes and success share per send month."""
    return features.success_by_send_month(_tables(spark, data_dir).campaigns, cutoff, excluded_lists, threshold)


def campaign_labels(spark: SparkSession, data_dir: str, cutoff=features.SEND_CUTOFF,
                    excluded_lists=features.EXCLUDED_LISTS, threshold=features.SUCCESS_THRESHOLD) -> DataFrame:
    """Send year and month, list code and success label per eligible campaign."""
    return features.campaign_labels(_tables(spark, data_dir).campaigns, cutoff, excluded_lists, threshold)


def campaign_features(spark: SparkSession, data_dir: str, cutoff=features.SEND_CUTOFF,
                      excluded_lists=features.EXCLUDED_LISTS, months: int = engagement.ENGAGEMENT_MONTHS,
                      threshold=features.SUCCESS_THRESHOLD) -> DataFrame:
    """The per-campaign modelling table."""
    t = _tables(spark, data_dir)
    return features.campaign_features(t.campaigns, t.activity, t.members, cutoff, excluded_lists, months,
                                      threshold)


def campaign_measures(spark: SparkSession, data_dir: str, months: int = engagement.ENGAGEMENT_MONTHS) -> DataFrame:
    """Every known campaign with the features that depend on no cutoff, excluded list or threshold."""
    t = _tables(spark, data_dir)
    return features.campaign_measures(engagement.known_campaigns(t.campaigns), t.activity, t.members, months)


def click_drivers(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Engaged clickers and list click rate against reported clicks; parameters as in ``campaign_features``."""
    return features.click_drivers(campaign_features(spark, data_dir, **params))


# --- deliveries, audiences and subjects -----------------------------------------------------

def delivered_campaign_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, open and click rates of each campaign over the people it reached."""
    return deliveries.delivered_campaign_rates(read_sends(spark, data_dir), _tables(spark, data_dir).activity)


def clicks_by_campaigns_received(spark: SparkSession, data_dir: str, since=FREQUENCY_COHORT_SINCE) -> DataFrame:
    """Mean clicks per person-month by the number of campaigns delivered in it."""
    return deliveries.clicks_by_campaigns_received(read_sends(spark, data_dir), _tables(spark, data_dir).activity, since)


def unanswered_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns each recipient got since the last open or click."""
    return deliveries.unanswered_campaigns(read_sends(spark, data_dir), _tables(spark, data_dir).activity)


def mailing_audience(spark: SparkSession, data_dir: str, since=FUNNEL_COHORT_SINCE) -> DataFrame:
    """Members to mail next, with the dormant ones marked."""
    t = _tables(spark, data_dir)
    return audience.mailing_audience(t.members, t.activity, since)


def member_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' own activity on their list beside the provider's rates."""
    t = _tables(spark, data_dir)
    return audience.member_engagement(t.members, t.activity)


def click_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long people keep clicking after the month of their first click."""
    return audience.click_retention(_tables(spark, data_dir).activity)


def subject_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rates of campaigns with and without each subject word."""
    return audience.subject_words(_tables(spark, data_dir).campaigns)


def provider_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mails and bounces by mailbox provider and month."""
    t = _tables(spark, data_dir)
    return deliveries.provider_bounces(read_sends(spark, data_dir), t.activity, t.members)


def mailing_frequency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks earned by each further campaign a month, within persons."""
    return deliveries.mailing_frequency_effect(read_sends(spark, data_dir), _tables(spark, data_dir).activity)


# --- responses and memberships --------------------------------------------------------------

def response_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery behind every open and click."""
    return responses.response_deliveries(read_sends(spark, data_dir), _tables(spark, data_dir).activity)


def reading_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Opens and clicks of each person grouped into sittings."""
    return responses.reading_sessions(_tables(spark, data_dir).activity, gap_minutes)


def campaign_unsubscribes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who left a list after each campaign."""
    return responses.campaign_unsubscribes(read_sends(spark, data_dir), _tables(spark, data_dir).members)


def unsubscribe_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of members who stay on each list for longer than a number of days."""
    return membership.unsubscribe_survival(_tables(spark, data_dir).members)


def list_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated people shared by each pair of lists."""
    return membership.list_audience_overlap(read_sends(spark, data_dir))
