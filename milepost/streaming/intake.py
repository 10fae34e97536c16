"""An input stage for watermarked jobs that captures late rows instead of silently dropping them.

Spark's stateful operators drop rows that are behind their watermark. This stage applies the same rule upstream: it
forwards the on-time rows of each micro-batch to the job, writes the late rows to a side output and stores their count.
It can also parse raw report lines, and end the job's feed on request without modifying the input directory.

    <output>/_intake         a ledger with the late rows and the quarantined malformed lines
    <output>/_intake/feed    the on-time rows, retained until the job has read them
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.arithmetic import as_long
from milepost.sources.ledger import Ledger, Step, Table
from milepost.streaming.feed import Feed, is_end_of_feed
from milepost.streaming.sinks import apply_batches


class WatermarkedInput:
    """Route rows of `schema` by event time `seconds`. A row over `lateness_s` behind an earlier batch's max is late."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        seconds: Column,
        lateness_s: int,
    ) -> None:
        if lateness_s < 0:
            raise ValueError(f"the lateness must not be negative, got {lateness_s}")
        self.ledger = Ledger(spark, f"{output_dir}/_intake")
        self._feed = Feed(spark, f"{self.ledger.path}/feed", schema)
        self._timely = Table("timely", schema)
        self._late = Table("late", schema)
        self._seconds = as_long(seconds)
        self._lateness_s = lateness_s

    @property
    def n_late(self) -> int:
        """The total number of late rows across this run and all previous runs."""
        return self.ledger.notes.get("n_late", 0)

    def late_rows(self) -> DataFrame:
        """Return the side output: exactly the rows that have an event time but were withheld from the job."""
        return self.ledger.read(self._late)

    def run(
        self,
        source: DataFrame,
        start_job: Callable[[DataFrame], StreamingQuery],
        *,
        parse: Callable[[Step, DataFrame], DataFrame] | None = None,
        catch_up: bool = False,
        end: bool = False,
    ) -> None:
        """Start or resume the job on the on-time rows of `source`, applying `parse` if given, and await termination.

        With `catch_up`, stop once all available input is processed. `end` also marks that input as complete, which
        flushes all pending results; any row that arrives afterwards is late.
        """

        def ingest_batch(step: Step, batch: DataFrame) -> None:
            self._admit(step, parse(step, batch) if parse else batch)

        def forward_to_job() -> None:
            published_parts.extend(self._release())
            job_query.processAllAvailable()
            # Retain the latest part: a restarted job rereads its last batch, but no earlier ones.
            while len(published_parts) > 1:
                self.ledger.storage.remove_own(published_parts.pop(0))

        job_query = start_job(self._feed.create().stream(batch_bytes=None))
        published_parts = []
        try:
            self._release()
            job_query.processAllAvailable()
            ingest_query = apply_batches(
                source,
                self.ledger,
                ingest_batch,
                available_now=catch_up or end,
                after_step=forward_to_job,
            )
            try:
                ingest_query.awaitTermination()
            finally:
                ingest_query.stop()
            if end and not self.ledger.notes.get("ended"):
                with self.ledger.step() as step:
                    step.notes["ended"] = True
                forward_to_job()
        finally:
            job_query.stop()

    def _admit(self, step: Step, df: DataFrame) -> None:
        metadata = step.notes
        max_time_s = step.notes.get("high_s")
        is_late = (
            self._seconds.isNotNull()
            if metadata.get("ended")
            else self._seconds + self._lateness_s < lit(max_time_s)
        )
        target_table = when(is_late, self._late.name).otherwise(self._timely.name)
        step.route(
            self._late.conform(df.where(self._seconds.isNotNull())),
            target_table,
            [self._timely, self._late],
        )
        metadata["high_s"], n_late, n_end_records = df.agg(
            greatest(F.max(self._seconds), lit(max_time_s)),
            count_if(is_late),
            count_if(is_end_of_feed(df)),
        ).first()
        metadata["n_late"] = metadata.get("n_late", 0) + n_late
        if metadata.get("ended"):
            metadata["high_s"] = max_time_s
        metadata["ended"] = metadata.get("ended") or n_end_records > 0
        metadata["to_release"] = [
            name for name in step.logged if name.startswith(f"{self._timely.name}/")
        ]

    def _release(self) -> list[str]:
        """Idempotently publish the last committed step's on-time rows to the feed, and return the new parts."""
        metadata = self.ledger.notes
        paths = (
            f"{self.ledger.path}/{name}" for name in metadata.get("to_release", [])
        )
        parts = [
            self._feed.adopt(path) for path in paths if self.ledger.storage.exists(path)
        ]
        if metadata.get("ended") and metadata.get("high_s") is not None:
            self._feed.end(metadata["high_s"])
        return parts
