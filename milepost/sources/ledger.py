"""Incrementally maintained tables backed by a commit log. Each step (a delivery or micro-batch) is one transaction.

A step writes its data to new directories, then publishes a small commit record that lists them. Readers only see
committed directories, so a step is atomic across all of its tables and a failed step can simply be retried.
Nothing is overwritten, and a writer only deletes directories that it created. Concurrent writers are not supported.

    <path>/_steps/<number>.json                        commit record: step ID, notes and directories written
    <path>/<table>/<number>-<attempt>/[part=<n>/]      Parquet, CSV or text data files
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from milepost.session import bounded_tasks
from milepost.sources.files import write_by_folder, write_files
from milepost.sources.storage import Storage
from milepost.sources.tables import create_empty_df
from milepost.sources.workspace import materialize, scratch_space

# In a table with a `merge`, a partition is compacted into one directory when its directory count exceeds this limit.
MAX_UNMERGED_FOLDERS = 12

# Stored bytes per shuffle partition during compaction. Bounded because a task holds all of its merge keys in memory.
MERGE_TASK_BYTES = 4 * 2**20

# Steps between commit records that include a state summary. Limits how many records are read when opening a ledger.
COMPACTION_INTERVAL = 16

# Replaced directories are retained for this many steps so that in-flight readers can finish.
READER_GRACE_STEPS = 32

_MERGED_SUFFIX = "-merged"
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Table:
    """Definition of a ledger table. Tables are append-only by default.

    With a `merge`, the table is merge-on-read: steps write only deltas, and `merge` resolves them to the current rows.
    It must preserve the schema and accept its own output in place of the deltas that produced it. `partition` is a SQL
    expression that maps each row to a non-null integer, identical for rows that merge together; steps then read and
    compact only the affected partitions. A `snapshot` table holds only the most recent write.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition: str | None = None
    snapshot: bool = False
    file_format: str = "parquet"

    @property
    def is_log(self) -> bool:
        """Whether this is an append-only log. Its directories are never replaced, so writers need not track them."""
        return not (self.merge or self.partition or self.snapshot)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema."""
        schema = StructType.fromDDL(self.schema)
        return rows.select(*schema.names).to(schema)

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs that `rows` map to."""
        return {
            partition_id
            for (partition_id,) in rows.selectExpr(self.partition).distinct().collect()
        }


class Ledger:
    """A view of the tables under `path` as of when it was opened, plus any steps committed through this instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.storage = Storage(spark, path)
        self.notes: dict[str, Any] = {}
        self._source: str | None = None
        self._id_ranges: list[list[int]] = []
        self._folders: list[str] = []
        self._logged_since_summary: list[str] = []
        self._own_folders: set[str] = set()
        self._replaced_at: dict[str, int] = {}
        n_steps = self._count_steps()
        self._n_steps = n_steps - n_steps % COMPACTION_INTERVAL
        if self._n_steps:
            record = self._record(self._n_steps - 1)
            self._source = record["source"]
            self.notes = record["notes"]
            self._id_ranges = record["summary"]["ids"]
            self._folders = record["summary"]["folders"]
        for step_number in range(self._n_steps, n_steps):
            self._follow(self._record(step_number))

    @property
    def step_ids(self) -> list[int]:
        """The IDs of all committed steps, in ascending order."""
        return [
            step_id
            for first, last in self._id_ranges
            for step_id in range(first, last + 1)
        ]

    def folders(
        self, table: Table, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        """Return a table's data directories, oldest first, optionally filtered by partition."""
        paths = self._folders
        if table.is_log:
            summaries = map(
                self._record,
                range(COMPACTION_INTERVAL - 1, self._n_steps, COMPACTION_INTERVAL),
            )
            paths = [
                name for record in summaries for name in record["summary"]["logged"]
            ] + self._logged_since_summary
        return [
            f"{self.path}/{name}"
            for name in _filter_table_folders(paths, table, partitions)
        ]

    def partitions(self, table: Table) -> set[int]:
        """Return the IDs of the table partitions that have at least one data directory."""
        return set(map(_parse_partition_id, self.folders(table)))

    def entries(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table's raw rows without applying its `merge`."""
        return self.scan(table, self.folders(table, partitions))

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows, applying `merge` only to partitions changed since their last compaction."""
        changed_partitions = self._changed_partitions(table)
        if not changed_partitions:
            return self.entries(table)
        compacted_df = self.entries(table, self.partitions(table) - changed_partitions)
        return compacted_df.unionByName(
            table.merge(self.entries(table, changed_partitions))
        )

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given data directories using the table's schema and file format."""
        if not folders:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.load(
            folders, format=table.file_format, schema=table.schema
        )

    @contextmanager
    def step(self, step_id: int | None = None, n_rows: int = 0) -> Iterator["Step"]:
        """Open a step and commit it if the block exits without an error. Its ID, if any, is added to `step_ids`.

        Data materialized inside the block is deleted on exit.
        """
        step = Step(self, step_id, self._n_steps, n_rows)
        with scratch_space(self.spark):
            yield step
        record = dict(id=step.id, source=self._source, notes=step.notes)
        record |= dict(added=step.added, replaced=step.replaced, logged=step.logged)
        if (step.number + 1) % COMPACTION_INTERVAL == 0:
            record["summary"] = self._state_after(record)
        self.storage.publish_text(self._record_path(step.number), json.dumps(record))
        self._follow(record)
        self._own_folders.update(step.added)
        self._replaced_at |= dict.fromkeys(
            self._own_folders.intersection(step.replaced), self._n_steps
        )
        self._own_folders.difference_update(step.replaced)
        self.reclaim(READER_GRACE_STEPS)

    def apply(
        self,
        step_id: int,
        rows: DataFrame,
        update_fn: "Update",
        source: str = "deliveries",
        *,
        n_rows: int = 0,
    ) -> bool:
        """Run `update_fn` on `rows` as an idempotent step. Return True if it ran, False if already committed.

        All step IDs must come from the same `source`; otherwise an ID collision could cause new data to be skipped.
        """
        if self._source not in (None, source):
            raise ValueError(
                f"the steps of {self.path} come from {self._source}, not from {source}"
            )
        self._source = source
        if any(first <= step_id <= last for first, last in self._id_ranges):
            return False
        with self.step(step_id, n_rows) as step:
            update_fn(step, rows)
        return True

    def compact(self, table: Table) -> None:
        """Compact each changed partition into one directory of merged rows. Steps also trigger this automatically."""
        if changed_partitions := self._changed_partitions(table):
            with self.step() as step:
                step.compact(table, changed_partitions)

    def reclaim(self, grace_steps: int = 0) -> None:
        """Delete directories written by this instance that were replaced at least `grace_steps` steps ago."""
        for name, replaced_at in list(self._replaced_at.items()):
            if self._n_steps - replaced_at >= grace_steps:
                self.storage.remove_own(f"{self.path}/{name}")
                del self._replaced_at[name]

    def _changed_partitions(self, table: Table) -> set[int | None]:
        dir_names = _filter_table_folders(self._folders, table) if table.merge else []
        return {
            _parse_partition_id(name)
            for name in dir_names
            if not name.split("/")[1].endswith(_MERGED_SUFFIX)
        }

    def _record_path(self, step_number: int) -> str:
        return f"{self.path}/_steps/{step_number:010d}.json"

    def _record(self, step_number: int) -> dict[str, Any]:
        return json.loads(self.storage.read_text(self._record_path(step_number)))

    def _count_steps(self) -> int:
        """Count the commit records. They are numbered contiguously, so a binary search avoids a directory listing."""
        limit = 1
        while self.storage.exists(self._record_path(limit - 1)):
            limit *= 2
        return bisect_left(
            range(limit),
            True,
            key=lambda n: not self.storage.exists(self._record_path(n)),
        )

    def _state_after(self, record: dict[str, Any]) -> dict[str, list]:
        id_ranges, replaced = [], set(record["replaced"])
        for first, last in sorted(
            self._id_ranges + ([] if record["id"] is None else [[record["id"]] * 2])
        ):
            id_ranges.append(
                [
                    (
                        id_ranges.pop()[0]
                        if id_ranges and id_ranges[-1][1] + 1 == first
                        else first
                    ),
                    last,
                ]
            )
        active_dirs = [
            name for name in self._folders + record["added"] if name not in replaced
        ]
        return {
            "ids": id_ranges,
            "folders": active_dirs,
            "logged": self._logged_since_summary + record["logged"],
        }

    def _follow(self, record: dict[str, Any]) -> None:
        state = self._state_after(record)
        self._n_steps += 1
        self._source, self.notes = record["source"], record["notes"]
        self._id_ranges, self._folders = state["ids"], state["folders"]
        self._logged_since_summary = [] if "summary" in record else state["logged"]


class Step:
    """An open transaction that may write each table once. Its `ledger` shows the previous state until it commits.

    `notes` holds small metadata values, such as a watermark, that are committed with the step and passed to the next.
    `n_rows` is the input row count, used to size shuffles. It is 0 if unknown.
    """

    def __init__(
        self, ledger: Ledger, step_id: int | None, step_number: int, n_rows: int = 0
    ) -> None:
        self.ledger = ledger
        self.id = step_id
        self.number = step_number
        self.n_rows = n_rows
        self.notes = dict(ledger.notes)
        self.added: list[str] = []
        self.replaced: list[str] = []
        self.logged: list[str] = []
        self._attempt = f"{step_number:010d}-{uuid4().hex[:8]}"

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write `rows` to a table and return a DataFrame backed by the written files, which is cheap to reuse."""
        if table.snapshot:
            self.clear(table)
        written_df = self._scan(table, self._save(table, rows, self._attempt))
        if table.merge:
            dir_counts = Counter(map(_parse_partition_id, self._current(table)))
            if partitions_to_compact := {
                partition
                for partition, n in dir_counts.items()
                if n > MAX_UNMERGED_FOLDERS
            }:
                self.compact(table, partitions_to_compact)
        return written_df

    def compact(self, table: Table, partitions: Collection[int | None]) -> None:
        """Compact the given partitions with the table's `merge`, scaling parallelism to their stored size."""
        ledger = self.ledger
        dir_names = self._current(table, partitions)
        stored_bytes = sum(
            ledger.storage.size(f"{ledger.path}/{name}") for name in dir_names
        )
        with bounded_tasks(ledger.spark, ceil(stored_bytes / MERGE_TASK_BYTES)):
            self.rewrite(table, table.merge(self._scan(table, dir_names)), partitions)

    def rewrite(
        self, table: Table, merged_df: DataFrame, partitions: Collection[int | None]
    ) -> None:
        """Replace the contents of the given partitions with already merged rows."""
        self.clear(table, partitions)
        self._save(table, merged_df, self._attempt + _MERGED_SUFFIX)

    def clear(
        self, table: Table, partitions: Collection[int | None] | None = None
    ) -> None:
        """Truncate a table, or the given partitions, without reading any data."""
        self.replaced += self._current(table, partitions)

    def route(self, rows: DataFrame, table_name: Column, tables: list[Table]) -> None:
        """Route each row to the table named by `table_name` in one pass. Tables must be Parquet logs or snapshots."""
        with self.ledger.storage.draft_folder(
            f"{self.ledger.path}/routed"
        ) as staging_dir:
            write_by_folder(
                rows.withColumn("table_name", table_name), staging_dir, "table_name"
            )
            for table in tables:
                self._adopt(table, f"{staging_dir}/table_name={table.name}")

    def sift(
        self,
        rows: DataFrame,
        label: str,
        valid_value: str,
        table: Table,
        rejects_table: Table,
    ) -> bool:
        """Write rows whose `label` column equals `valid_value` to `table`, and all others to `rejects_table`.

        `valid_value` must be a plain word, and `table` a Parquet log or snapshot. `rejects_table` has the same columns
        plus the label. Valid rows are written once and never re-read. Returns whether the input had any rows.
        """
        with self.ledger.storage.draft_folder(
            f"{self.ledger.path}/sifted"
        ) as staging_dir:
            staged_df = materialize(
                rejects_table.conform(rows), by=[label], path=f"{staging_dir}/rows"
            )
            has_rows = bool(self.ledger.storage.names(f"{staging_dir}/rows"))
            self.write(
                rejects_table, staged_df.where(~col(label).eqNullSafe(valid_value))
            )
            self._adopt(table, f"{staging_dir}/rows/{label}={valid_value}")
        return has_rows

    def appended(self, log_table: Table) -> DataFrame:
        """Return the rows that this step has appended to a log table."""
        return self._scan(log_table, _filter_table_folders(self.logged, log_table))

    def _current(
        self, table: Table, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        committed_dirs = [
            path.removeprefix(f"{self.ledger.path}/")
            for path in self.ledger.folders(table, partitions)
        ]
        return committed_dirs + _filter_table_folders(self.added, table, partitions)

    def _scan(self, table: Table, dir_names: list[str]) -> DataFrame:
        return self.ledger.scan(
            table, [f"{self.ledger.path}/{name}" for name in dir_names]
        )

    def _adopt(self, table: Table, staging_dir: str) -> None:
        """Move a directory staged by this step into a table. The directory does not exist if no rows were written."""
        if table.snapshot:
            self.clear(table)
        if self.ledger.storage.exists(staging_dir):
            (self.logged if table.is_log else self.added).append(
                f"{table.name}/{self._attempt}"
            )
            self.ledger.storage.rename(
                staging_dir, f"{self.ledger.path}/{table.name}/{self._attempt}"
            )

    def _save(self, table: Table, rows: DataFrame, attempt_id: str) -> list[str]:
        dir_name = f"{table.name}/{attempt_id}"
        rows = table.conform(rows)
        path = f"{self.ledger.path}/{dir_name}"
        dir_names = [dir_name]
        if table.partition:
            write_by_folder(
                rows.withColumn(_PARTITION_COLUMN, expr(table.partition)),
                path,
                _PARTITION_COLUMN,
                table.file_format,
            )
            dir_names = [
                f"{dir_name}/{partition_dir}"
                for partition_dir in self.ledger.storage.names(path)
            ]
        else:
            write_files(rows, path, table.file_format)
        (self.logged if table.is_log else self.added).extend(dir_names)
        return dir_names


def _parse_partition_id(folder: str) -> int | None:
    name = folder.rpartition("/")[2]
    return (
        int(name.removeprefix(f"{_PARTITION_COLUMN}="))
        if name.startswith(f"{_PARTITION_COLUMN}=")
        else None
    )


def _filter_table_folders(
    dir_names: list[str], table: Table, partitions: Collection[int | None] | None = None
) -> list[str]:
    table_dirs = (name for name in dir_names if name.startswith(f"{table.name}/"))
    return [
        name
        for name in table_dirs
        if partitions is None or _parse_partition_id(name) in partitions
    ]


# Callback that processes one delivery or micro-batch of an incremental job.
Update = Callable[[Step, DataFrame], None]
