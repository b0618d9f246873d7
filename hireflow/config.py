"""Run configuration: integration settings, report periods and status vocabularies."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    """Integration settings of one deployment.

    Secrets are passed in by the caller and never written to a table.
    """

    site: str = "https://careers.example.com"
    channel: str = "JobBoard"
    method: str = "XML_FEED"
    auto_post: bool = True
    publisher: str | None = None
    publisher_url: str | None = None
    contact_email: str | None = None
    api_token: str | None = None
    webhook_secret: str = ""
    # False checks webhook signatures in Arrow batches, keeping the secret out of query plans.
    sign_in_plan: bool = True

    @property
    def feed_publisher(self) -> str:
        return self.publisher or "Company"

    @property
    def feed_publisher_url(self) -> str:
        return self.publisher_url or self.site

    @property
    def has_token(self) -> bool:
        return bool(self.api_token)

    def job_url(self, job_id: Column) -> Column:
        return F.concat(F.lit(self.site.rstrip("/") + "/jobs/"), job_id)


@dataclass(frozen=True)
class Period:
    """A closed range of calendar days: start 00:00 <= ts < end + 1 day."""

    start: dt.date | None
    end: dt.date | None

    @classmethod
    def ending(cls, as_of: dt.datetime, days: int = 30) -> "Period":
        end = as_of.date() - dt.timedelta(days=1)
        return cls(end - dt.timedelta(days=days - 1), end)

    def contains(self, ts: Column) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (ts >= ts_lit(dt.datetime.combine(self.start, dt.time())))
        if self.end is not None:
            upper = dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())
            cond = cond & (ts < ts_lit(upper))
        return cond


@dataclass(frozen=True)
class StatusSets:
    """Ledger status groups used by the health reports.

    The ledger writes Draft and Error while older monitors count Failed and
    Pending, so both spellings are accepted by default.
    """

    successful: tuple[str, ...] = ("Posted",)
    active: tuple[str, ...] = ("Posted", "Active")
    failed: tuple[str, ...] = ("Error", "Failed")
    pending: tuple[str, ...] = ("Draft", "Pending")


@dataclass(frozen=True)
class ReportScope:
    """Optional filters shared by the applicant reports."""

    period: Period
    company: str | None = None
    job: str | None = None
    source: str | None = None
    channel: str = "JobBoard"


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal; stored timestamps carry no zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")
