"""SparkSession creation and configuration helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Size limits that `bounded_tasks` applies to file scan partitions and AQE-coalesced shuffle partitions.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

_SETTINGS_LOCK = RLock()

# For each overridden config key: the session's original value, followed by the active overrides in entry order.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_OVERRIDES_LOCK = RLock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Resource sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Capturing a Python call site for every column expression and rendering the full plan after every
            # stage add significant overhead to short jobs.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Large enough to reuse generated code across deliveries or micro-batches.
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the original value is restored when the last one exits."""
    with _CONF_OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _conf_overrides.setdefault((spark, key), [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str], *, exclusive: bool = True
) -> Iterator[None]:
    """Temporarily apply `settings` as defaults for keys that are not set on the session.

    `exclusive` contexts are serialized across threads; other contexts do not block. A setting already applied by an
    overlapping context keeps its value until both have exited.
    """
    with _SETTINGS_LOCK if exclusive else nullcontext(), ExitStack() as stack:
        with _CONF_OVERRIDES_LOCK:
            for key, value in settings.items():
                current_value = spark.conf.get(key, None)
                if current_value is None or (spark, key) in _conf_overrides:
                    stack.enter_context(
                        held_setting(spark, key, current_value or value)
                    )
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Limit partition sizes for aggregations that buffer nearly all of their input on both sides of a shuffle.

    Shuffles use at least `min_partitions`. Session settings that already produce smaller tasks are preserved.
    """
    parse_bytes = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key, str(limit))))
        for key, limit in _PARTITION_SIZE_SETTINGS.items()
    }
    settings[SHUFFLE_PARTITIONS] = max(min_partitions, get_shuffle_partitions(spark))
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(held_setting(spark, key, str(value)))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Waits for all actions and raises the first failure. Actions inherit the caller's job group, scheduler pool and
    scratch space.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()
