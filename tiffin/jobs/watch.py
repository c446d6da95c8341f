"""Schedule the daily and hourly jobs against a shared warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import BATCH_HOUR
from tiffin.jobs.daily import DailyJob


def last_due_date(now: datetime) -> date:
    """Return the latest date whose morning batch is due."""
    return (now - timedelta(hours=BATCH_HOUR)).date()


@dataclass(frozen=True)
class JobScheduler:
    """Runs both jobs. Each checkpoints its progress in the warehouse, so a new JobScheduler resumes after a restart.

    Attributes:
        start_hourly: Starts the hourly stream. Accepts the `every` keyword argument of `start_query`.
    """

    daily: DailyJob
    start_hourly: Callable[..., StreamingQuery]

    def catch_up(self, now: datetime | None = None) -> None:
        """Apply the daily batches due by `now` (all of them if None), then load the available hourly folders."""
        self.daily.run(until=now and last_due_date(now))
        self.start_hourly(every=None).awaitTermination()

    def run(
        self, poll_seconds: int = 60, clock: Callable[[], datetime] = datetime.now
    ) -> None:
        """Apply the batches that are due, then run the hourly stream continuously and the daily job each morning."""
        last_applied_date = last_due_date(clock())
        self.daily.run(until=last_applied_date)
        query = self.start_hourly(every=f"{poll_seconds} seconds")
        try:
            while not query.awaitTermination(poll_seconds):
                if (due_date := last_due_date(clock())) > last_applied_date:
                    self.daily.run(until=due_date)
                    last_applied_date = due_date
        finally:
            query.stop()
