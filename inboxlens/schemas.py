"""Declared schemas of the three email tables.

Every column is nullable.  Ids, categories and free text are strings, counts
are bigint, rates are doubles (7% is 0.07) and times are timestamps without a
time zone, read exactly as the export stored them.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACTIVITY = "email_activity"
CAMPAIGNS = "email_campaigns"
MEMBERS = "email_lists"
SENDS = "email_sends"


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One action (open, click or bounce) by one recipient on one campaign; no key.
ACTIVITY_SCHEMA = _schema(
    ("action", StringType()),
    ("campaign_id", StringType()),
    ("email_address", StringType()),
    ("email_id", StringType()),
    ("list_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("type", StringType()),
)

# One campaign, keyed by id (repeated ids are identical copies).
CAMPAIGNS_SCHEMA = _schema(
    ("create_time", TimestampNTZType()),
    ("delivery_status_enabled", BooleanType()),
    ("emails_sent", LongType()),
    ("id", StringType()),
    ("recipients_list_id", StringType()),
    ("recipients_recipient_count", LongType()),
    ("report_summary_click_rate", DoubleType()),
    ("report_summary_clicks", LongType()),
    ("report_summary_open_rate", DoubleType()),
    ("report_summary_opens", LongType()),
    ("report_summary_unique_opens", LongType()),
    ("send_time", TimestampNTZType()),
)

# The current state of one member of one mailing list.
MEMBERS_SCHEMA = _schema(
    ("email_address", StringType()),
    ("email_client", StringType()),
    ("email_type", StringType()),
    ("id", StringType()),
    ("language", StringType()),
    ("last_changed", TimestampNTZType()),
    ("list_id", StringType()),
    ("location_country_code", StringType()),
    ("location_timezone", StringType()),
    ("stats_avg_click_rate", DoubleType()),
    ("stats_avg_open_rate", DoubleType()),
    ("status", StringType()),
    ("timestamp_signup", TimestampNTZType()),
)

# One delivery of one campaign to one recipient; no key.
SENDS_SCHEMA = _schema(
    ("campaign_id", StringType()),
    ("email_id", StringType()),
    ("list_id", StringType()),
    ("delivered_at", TimestampNTZType()),
)

SCHEMAS = {
    ACTIVITY: ACTIVITY_SCHEMA,
    CAMPAIGNS: CAMPAIGNS_SCHEMA,
    MEMBERS: MEMBERS_SCHEMA,
}

# Columns compared by the duplicate reports: every declared column of each table.
DUPLICATE_CHECK_COLUMNS = {name: [f.name for f in schema] for name, schema in SCHEMAS.items()}
