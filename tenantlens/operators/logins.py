"""Login and session events and the users they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens import config
from tenantlens.functions.labels import is_staff_email
from tenantlens.functions.payload import normalized_email, payload_text
from tenantlens.operators.joins import join_known


def events_of(logs: DataFrame, url: str) -> DataFrame:
    """Requests to exactly one URL (the event type)."""
    return logs.where(F.col("url") == url)


def login_requests(logs: DataFrame, login_url: str = config.LOGIN_URL) -> DataFrame:
    """Login requests with the payload e-mail extracted once.

    Columns: log_id, created_at, platform, email (as stored), email_key (matching key).
    """
    return (events_of(logs, login_url)
            .select(F.col("id").alias("log_id"), "created_at", "platform",
                    payload_text(F.col("request_parameters"), "email").alias("email"))
            .withColumn("email_key", normalized_email(F.col("email"))))


def user_email_keys(users: DataFrame) -> DataFrame:
    """Users with a non-NULL matching key: user_id, company_id, user_email, email_key."""
    return (users.where(F.col("email").isNotNull())
            .select(F.col("id").alias("user_id"), "company_id", F.col("email").alias("user_email"),
                    normalized_email(F.col("email")).alias("email_key")))


def resolve_logins(logins: DataFrame, users: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Attach every user whose e-mail matches the login's payload e-mail.

    Shared e-mails repeat the login; with ``keep_unmatched`` a login without a
    match stays once with NULL user columns (left join), otherwise it is dropped.
    """
    keyed = user_email_keys(users)
    if not keep_unmatched:
        return logins.join(keyed, "email_key")
    return join_known(logins, keyed.withColumnRenamed("email_key", "_email"), "email_key", "_email", "log_id")


def non_staff_users(users: DataFrame, domain: str = config.STAFF_EMAIL_DOMAIN) -> DataFrame:
    """Users with an e-mail that lacks the staff domain (NULL e-mails dropped)."""
    return users.where(F.col("email").isNotNull() & ~is_staff_email(F.col("email"), domain))


def member_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose (company_id, company_user_id) is a registered user of that company."""
    members = users.select(F.col("id").alias("company_user_id"), "company_id")
    return events.join(members, ["company_id", "company_user_id"], "left_semi")


def session_users(logs: DataFrame, users: DataFrame | None = None, session_url: str = config.SESSION_URL) -> DataFrame:
    """Session events (company_id, company_user_id, created_at) with both ids set. When
    ``users`` is given, only the last event of each registered member: events are
    reduced before they meet the users."""
    ev = (events_of(logs, session_url)
          .where(F.col("company_id").isNotNull() & F.col("company_user_id").isNotNull())
          .select("company_id", "company_user_id", "created_at"))
    if users is None:
        return ev
    return member_events(ev.groupBy("company_id", "company_user_id").agg(F.max("created_at").alias("created_at")), users)
