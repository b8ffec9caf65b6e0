"""Jobs over broker records: decoding, quality, traffic, sessions, audience.

Every job reads ``topic_messages`` of a data folder and decodes only the
topics it needs; page-view measures share :func:`encore.operators.decode.page_views`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import audience, cancellations, decode, history, paths, quality, sessions, simulator_config, traffic, unusual
from encore.session import cut_lineage, scratch_dir, use_utc
from encore.sources import tables


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.topic_messages(spark, root)


def _page_views(spark: SparkSession, root: str) -> DataFrame:
    return decode.page_views(_messages(spark, root))


def _page_view_copies(spark: SparkSession, root: str) -> DataFrame:
    return decode.page_view_copies(_messages(spark, root))


# Decoding -------------------------------------------------------------------

def enrich_listen_events(spark: SparkSession, root: str) -> DataFrame:
    """Every listen message as a typed, enriched song-play row."""
    return decode.listen_events(_messages(spark, root))


def enrich_auth_events(spark: SparkSession, root: str) -> DataFrame:
    """Every login-attempt message as a typed, enriched row."""
    return decode.auth_events(_messages(spark, root))


def enrich_page_view_events(spark: SparkSession, root: str) -> DataFrame:
    """Every page-request message as a typed, enriched row."""
    return decode.page_view_events(_messages(spark, root))


def enrich_status_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Every account-status message as a typed, enriched row."""
    return decode.status_change_events(_messages(spark, root))


def mask_user_details(spark: SparkSession, root: str,
                      hidden_statuses: Sequence[str] = ("Cancelled", "Logged Out")) -> DataFrame:
    """Page views with personal fields hidden for the given login states."""
    return quality.mask_user_details(decode.page_view_events(_messages(spark, root)), hidden_statuses)


# Quality and feed health ----------------------------------------------------

def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reject reasons of every record of the four topics."""
    return quality.validate_all(_messages(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Key profile of the payloads of each topic."""
    messages = _messages(spark, root)
    out = quality.other_topics_profile(messages)
    for topic in schemas.TOPICS:
        out = out.unionByName(quality.payload_field_profile(messages, topic))
    return out


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered more than once, with copy counts."""
    return quality.duplicate_messages(_messages(spark, root))


def hourly_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, empty payloads and bytes per topic and broker hour."""
    return traffic.hourly_topic_volume(_messages(spark, root))


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Broker lateness per topic and event date."""
    return traffic.arrival_lateness(_messages(spark, root))


def missed_by_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Listen messages per hour that arrived after that hour's load."""
    return traffic.missed_by_hourly_load(_messages(spark, root))


def stream_to_warehouse_latency(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that the last song play of each event hour waits for its load."""
    messages = _messages(spark, root)
    return traffic.warehouse_latency(messages.where(F.col("topic") == schemas.LISTEN))


def anonymous_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of logged-out page requests."""
    return traffic.anonymous_traffic_share(_page_views(spark, root))


def login_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily login attempts and success rate."""
    messages = _messages(spark, root)
    once = decode.unique_payloads(messages, schemas.AUTH)
    rows = decode.enrich_events(once, schemas.AUTH, with_t=True).where(F.col("t").isNotNull())
    return traffic.login_success_rate(rows)


def subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily upgrades, downgrades and cancellations."""
    return traffic.subscription_changes(_page_views(spark, root))


def session_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with holes in their event numbering."""
    return sessions.sequence_gaps(decode.page_view_events(_messages(spark, root)))


# Sessions -------------------------------------------------------------------

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with times, counts and first and last page."""
    return sessions.session_summary(_page_views(spark, root))


def entry_states(spark: SparkSession, root: str) -> DataFrame:
    """How sessions begin."""
    return sessions.entry_states(_page_view_copies(spark, root))


def new_user_entry_states(spark: SparkSession, root: str) -> DataFrame:
    """How new users arrive."""
    return sessions.new_user_entry_states(_page_view_copies(spark, root))


def daily_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Session starts per hour of day."""
    return sessions.daily_cycle(sessions.session_summary(_page_view_copies(spark, root)))


DEFAULT_HOLIDAYS = ("2024-02-19", "2024-03-29")


def day_type_traffic(spark: SparkSession, root: str,
                     holidays: Sequence[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    """Mean session starts per weekday, weekend day and holiday."""
    return sessions.day_type_traffic(sessions.session_summary(_page_view_copies(spark, root)), list(holidays))


def unusual_traffic_hours(spark: SparkSession, root: str, holidays: Sequence[str] = DEFAULT_HOLIDAYS,
                          threshold: float = 3.5) -> DataFrame:
    """Every hour of page requests, with those marked that are far from usual."""
    return unusual.unusual_hours(_page_views(spark, root), list(holidays), threshold)


def common_session_paths(spark: SparkSession, root: str, min_share: float = 0.1) -> DataFrame:
    """Paths through the site that at least ``min_share`` of all sessions contain."""
    return paths.common_paths(_page_views(spark, root), min_share)


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions open per clock hour."""
    return sessions.concurrent_sessions(sessions.session_summary(_page_view_copies(spark, root)))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily upgrade-page visitors and conversions."""
    return sessions.upgrade_funnel(_page_view_copies(spark, root))


def session_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Pauses between a user's sessions."""
    return sessions.session_gaps(sessions.session_summary(_page_view_copies(spark, root)))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """The page state machine: next-page counts and probabilities."""
    return sessions.page_transitions(_page_views(spark, root))


def page_state_stationary(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of each page."""
    return sessions.page_stationary(_page_views(spark, root))


def event_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user think-time statistics."""
    return sessions.event_gaps(_page_views(spark, root))


def sessionize_by_gap(spark: SparkSession, root: str, gap_seconds: float = 1800) -> DataFrame:
    """Sessions rebuilt from time gaps."""
    return sessions.sessionize(_page_views(spark, root), gap_seconds=gap_seconds)


def sample_sessions_by_level(spark: SparkSession, root: str, fraction: float = 0.1,
                             seed: int = 7) -> DataFrame:
    """A repeatable sample of whole sessions, stratified by starting level."""
    return sessions.sample_sessions(_page_views(spark, root), fraction=fraction, seed=seed)


def approx_session_length_quantiles(spark: SparkSession, root: str,
                                    quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate session-length quantiles."""
    return sessions.session_length_quantiles(
        sessions.session_summary(_page_views(spark, root)), quantiles)


# Audience -------------------------------------------------------------------

def user_growth(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Active, new and lost users per period."""
    return audience.user_growth(_page_view_copies(spark, root), period)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohort retention."""
    return audience.weekly_retention(_page_view_copies(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per user."""
    return audience.user_profiles(_page_views(spark, root))


def user_churn_signals(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Days since each user's last activity, their last level and cancellation."""
    messages = _messages(spark, root)
    changes = decode.enrich_events(decode.unique_payloads(messages, schemas.STATUS_CHANGE), schemas.STATUS_CHANGE,
                                   keep=("partition", "offset"), with_t=True)
    return audience.churn_signals(decode.page_views(messages), changes, as_of)


def fit_simulator_config(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Derive a simulator's settings from the page views and write them as JSON."""
    settings = cut_lineage(simulator_config.simulator_settings(_page_views(spark, root)))
    simulator_config.write_config(settings, path or scratch_dir(spark, "simulator-config"))
    return settings


def activity_history(spark: SparkSession, root: str) -> DataFrame:
    """The actions of all topics, each once."""
    return history.activity_history(_messages(spark, root))


def predict_cancellations(spark: SparkSession, root: str, weeks: int = 4, as_of: date | None = None) -> DataFrame:
    """Per active user, how likely a cancellation is in the coming weeks."""
    return cancellations.predict_cancellations(_page_views(spark, root), weeks, as_of)


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Free and paid intervals per user."""
    return audience.level_history(_page_views(spark, root))


def heavy_users(spark: SparkSession, root: str, threshold: int = 60) -> DataFrame:
    """Accounts with implausibly many requests in an hour."""
    return audience.heavy_users(_page_views(spark, root), threshold)


# Reference SQL (DuckDB) for jobs over the raw records; the tests compare with it.

DUPLICATE_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

HOURLY_TOPIC_VOLUME_SQL = """
SELECT topic, date_trunc('hour', timestamp) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM topic_messages GROUP BY topic, date_trunc('hour', timestamp)
"""
