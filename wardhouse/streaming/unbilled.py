"""Reconciliation of the visit and billing streams to detect completed visits that were not billed on time."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardhouse.functions.dates import days, timestamp_literal
from wardhouse.operators.frames import drop_null_keys, union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.plans.staging import stg_appointments, stg_billing
from wardhouse.sources.versioned import VersionedTable
from wardhouse.streaming.runner import MicroBatch, for_each_batch, replace_idempotent

# A bill must arrive within this many days before or after the visit's completion.
GRACE_DAYS = 30

_EVENT_SCHEMA = "visit_id string, loaded_at timestamp_ntz, is_bill boolean"
_EVALUATED_UNTIL = "judged_until"


@dataclass(frozen=True)
class UnbilledVisitMonitor:
    """Appends to ``unbilled`` each visit with no bill within ``grace_days`` before or after its completion.

    Both streams must arrive in load order, but either may run ahead. A visit is evaluated once, when
    both streams have passed its deadline. ``events`` retains only the first completions and the bills
    that pending deadlines may still need. Deadlines at or after ``observed_until`` are not evaluated.
    """

    events: VersionedTable
    unbilled: VersionedTable
    grace_days: int = GRACE_DAYS
    observed_until: datetime = datetime.max

    def start(
        self,
        visits: DataFrame,
        bills: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming both raw streams. State retains every completion, as duplicates may arrive at any time."""
        completed_visits = stg_appointments(visits).filter("is_completed")
        completion_events = completed_visits.groupBy("visit_id").agg(
            F.min("loaded_at").alias("loaded_at")
        )
        bill_events = drop_null_keys(stg_billing(bills), ["visit_id"]).select(
            "visit_id", "loaded_at"
        )
        events = completion_events.withColumn("is_bill", F.lit(False)).unionByName(
            bill_events.withColumn("is_bill", F.lit(True))
        )
        return for_each_batch(
            events, self._note_and_judge, checkpoint, trigger_interval, "update"
        )

    def close(self, complete_until: datetime) -> None:
        """Evaluate deadlines before ``complete_until``. Both streams must be complete and consumed up to that time."""
        if not self.events.exists():
            self.events.create(StructType.fromDDL(_EVENT_SCHEMA))
        until = min(complete_until, self.observed_until)
        since = self._judged_until()
        if since is None or since < until:
            self.unbilled.append(
                self._overdue(since, until), marks={_EVALUATED_UNTIL: until.isoformat()}
            )

    def _judged_until(self) -> datetime | None:
        evaluated_until = self.unbilled.current().marks.get(_EVALUATED_UNTIL)
        return datetime.fromisoformat(evaluated_until) if evaluated_until else None

    def _note_and_judge(self, batch: MicroBatch) -> None:
        is_bill = F.col("is_bill")
        loaded_at = F.col("loaded_at")
        since = self._judged_until()
        grace_period = timedelta(self.grace_days)
        should_retain = _is_loaded_since(since and since - grace_period) | (
            is_bill & _is_loaded_since(since and since - 2 * grace_period)
        )
        events = union_all(
            [batch.rows, *([self.events.read()] if self.events.exists() else [])]
        )
        replace_idempotent(self.events, events.filter(should_retain).distinct(), batch)

        recent_events = self.events.read().filter(_is_loaded_since(since))
        high_watermarks = recent_events.agg(
            F.max(F.when(is_bill, loaded_at)), F.max(F.when(~is_bill, loaded_at))
        ).first()
        if None not in tuple(high_watermarks):
            self.close(min(high_watermarks))

    def _overdue(self, since: datetime | None, until: datetime) -> DataFrame:
        """Return unbilled visits with a deadline from ``since`` (inclusive) to ``until`` (exclusive)."""
        events = self.events.read()
        grace_period = timedelta(self.grace_days)
        is_due = _is_loaded_since(since and since - grace_period) & (
            F.col("loaded_at") < timestamp_literal(until - grace_period)
        )
        due_visits = events.filter(~F.col("is_bill") & is_due).select(
            "visit_id", F.col("loaded_at").alias("completed_at")
        )
        due_visits = due_visits.distinct().withColumn(
            "deadline", F.col("completed_at") + days(self.grace_days)
        )

        bills = events.filter(
            F.col("is_bill") & _is_loaded_since(since and since - 2 * grace_period)
        )
        is_on_time = F.col("loaded_at").between(
            F.col("completed_at") - days(self.grace_days), F.col("deadline")
        )
        billed_visit_ids = (
            lookup_join(bills, due_visits, ["visit_id"], "inner")
            .filter(is_on_time)
            .select("visit_id")
            .distinct()
        )
        return due_visits.join(billed_visit_ids, "visit_id", "left_anti")


def _is_loaded_since(cutoff: datetime | None) -> Column:
    return F.col("loaded_at") >= timestamp_literal(cutoff) if cutoff else F.lit(True)
