"""Spark runtime utilities for operators: shared scratch storage, lineage truncation and size checks."""

from __future__ import annotations

import functools
import math
import tempfile
import threading
import time
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.arrow import release_unused_memory
from millrace.sources import filesystem

_SPLIT_BYTES = 128 * 1024 * 1024
_COLLECTED_PARTIAL_BYTES = 16 * 1024 * 1024
_SLICE_NUMBERS = 65_536
_MAX_BUCKETS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_JVM_OPTIONS = "com.sun.management:type=HotSpotDiagnostic"
_TRIM_INTERVAL_SECONDS = 1.0
_HEAP_GROWTH_BYTES = 64 * 1024 * 1024
_FREE_HEAP_PERCENT = {"MinHeapFreeRatio": 20, "MaxHeapFreeRatio": 40}
_GC_TIME_FRACTION = 0.05

_RUN_FOLDER = f"millrace-{uuid.uuid4().hex}"
_materialized: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_cleanup_lock = threading.Lock()
_cleanup_settings: weakref.WeakKeyDictionary[SparkSession, list[str]] = (
    weakref.WeakKeyDictionary()
)
_next_trim: weakref.WeakKeyDictionary[SparkSession, float] = weakref.WeakKeyDictionary()
_next_shrink: weakref.WeakKeyDictionary[SparkSession, tuple[float, int]] = (
    weakref.WeakKeyDictionary()
)
_shrink_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The operators also work with any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("millrace").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _local_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='millrace-')}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's shared scratch directory, which is deleted when the run ends."""
    run_dir = f"{shared_folder(spark)}/{_RUN_FOLDER}"
    filesystem.make_temporary_folder(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def trim_driver_memory(spark: SparkSession) -> None:
    """Release freed driver memory to the OS, at most once per second.

    Planning many different jobs causes heavy JIT compilation. The C allocator retains the compiler's scratch memory,
    hundreds of megabytes off-heap, which counts against the container limit. JVMs without trim support are skipped.
    On a cluster, unused heap is also released. Local mode keeps it because tasks run in the driver JVM.
    """
    if time.monotonic() < _next_trim.get(spark, 0):
        return
    release_unused_memory()
    if not _is_local(spark):
        _shrink_heap(spark)
    jvm = spark._jvm
    try:
        server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        invoke_args[0], invoke_args[1] = (
            jvm.javax.management.ObjectName(_JVM_COMMANDS),
            "systemTrimNativeHeap",
        )
        # The MBean server's class is not exported, so call it through its public interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        next(method for method in methods if method.getName() == "invoke").invoke(
            server, invoke_args
        )
        _next_trim[spark] = time.monotonic() + _TRIM_INTERVAL_SECONDS
    except Py4JError:
        _next_trim[spark] = math.inf


def _shrink_heap(spark: SparkSession) -> None:
    """Run GC on the driver if its heap has grown, throttled to a small fraction of wall-clock time.

    By default the JVM keeps a heap over three times the size of its live data, and query planning touches all of it.
    """
    jvm_runtime = spark._jvm.java.lang.Runtime.getRuntime()
    with _shrink_lock:
        start_time, (next_gc_time, threshold_bytes) = (
            time.monotonic(),
            _next_shrink.get(spark, (0, 0)),
        )
        if start_time < next_gc_time or jvm_runtime.totalMemory() < threshold_bytes:
            return
        try:
            with _limit_free_heap(spark):
                jvm_runtime.gc()
            next_gc_time = (
                start_time + (time.monotonic() - start_time) / _GC_TIME_FRACTION
            )
        except (Py4JError, IllegalArgumentException):
            next_gc_time = math.inf
        _next_shrink[spark] = (
            next_gc_time,
            jvm_runtime.totalMemory() + _HEAP_GROWTH_BYTES,
        )


@contextmanager
def _limit_free_heap(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the JVM's heap free ratios so that GC releases most of the unused heap."""
    java = spark._jvm.java.lang
    factory = java.management.ManagementFactory
    bean_class = java.Class.forName("com.sun.management.HotSpotDiagnosticMXBean")
    options = factory.newPlatformMXBeanProxy(
        factory.getPlatformMBeanServer(), _JVM_OPTIONS, bean_class
    )
    with ExitStack() as stack:
        for name, percent in _FREE_HEAP_PERCENT.items():
            original_value = options.getVMOption(name).getValue()
            options.setVMOption(name, str(min(percent, int(original_value))))
            stack.callback(options.setVMOption, name, original_value)
        yield


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action in this context finishes, instead of waiting for GC.

    Safe for concurrent use. The last thread to exit restores the original setting.
    """
    with _cleanup_lock:
        saved_settings = _cleanup_settings.setdefault(spark, [])
        saved_settings.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, saved_settings.pop())


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to scratch storage as Parquet and reading it back.

    The result survives executor loss. Unlike a checkpoint, it is compressed, supports
    column pruning, and gives the optimizer accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "table")
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    trim_driver_memory(df.sparkSession)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int | None = None
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that joins on it shuffle only the other side.

    Spark stores bucketing metadata in the catalog, so a table is registered and then dropped once it is resolved.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    table_name = f"millrace_{uuid.uuid4().hex}"
    with shuffle_cleanup(spark):
        writer = df.write.bucketBy(
            min(n_buckets or task_count(spark), _MAX_BUCKETS), key
        )
        writer.saveAsTable(table_name, "parquet", path=path)
    trim_driver_memory(spark)
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _materialized[materialized_df] = path
    return materialized_df


def materialize_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_observed(df, rows=F.expr("count(1)"))
    return materialized_df, metrics["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        path = _materialized.pop(df, None)
        if path:
            filesystem.remove_temporary(df.sparkSession, path)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: the larger of the core and shuffle partition counts."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(core_count(spark), int(shuffle_partitions or 0))


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes from plan statistics, without running a job."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` for a compute-heavy stage.

    Adaptive query execution sizes partitions by bytes and would give such a stage too few tasks.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply :func:`repartition_for_compute` only if the scan is too small to give each core an input split."""
    return (
        repartition_for_compute(df, *keys)
        if estimated_bytes(df) < core_count(df.sparkSession) * _SPLIT_BYTES
        else df
    )


def repartition_evenly(df: DataFrame, index_col: Column) -> DataFrame:
    """Repartition a few expensive rows by ``index_col`` modulo the task count, avoiding skew from hash collisions."""
    n_tasks = task_count(df.sparkSession)
    return df.repartitionById(n_tasks, F.pmod(index_col, F.lit(n_tasks)).cast("int"))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as model parameters, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def sum_over_tasks(
    df: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype: type = np.float64,
    total_dtype: type = np.float64,
    max_tasks: float = math.inf,
) -> np.ndarray:
    """Reduce each partition to a vector of size ``length``, such as a gradient, and return the element-wise sum.

    Partial results are serialized as ``dtype`` and summed in double precision. Unless their combined size is
    small, executors aggregate them slice by slice, so the driver collects one copy regardless of the task count.
    A narrower ``total_dtype`` reduces the memory used by the final sum on the driver.
    Use ``max_tasks`` to limit parallelism: the optimizer would replace a caller's ``coalesce`` with the one here.
    """
    schema = "start long, numbers binary"

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial(batches).astype(dtype, copy=False).ravel()
        for start in range(0, length, _SLICE_NUMBERS):
            if (chunk := values[start : start + _SLICE_NUMBERS]).any():
                yield pa.record_batch({"start": [start], "numbers": [chunk.tobytes()]})

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            np.frombuffer(chunk.as_buffer(), dtype)
            for batch in batches
            for chunk in batch["numbers"]
        )
        slice_sum = sum(chunk.astype(np.float64) for chunk in chunks)
        yield pa.record_batch(
            {"start": [key[0].as_py()], "numbers": [slice_sum.astype(dtype).tobytes()]}
        )

    n_tasks = min(task_count(df.sparkSession), max_tasks)
    slices = df.coalesce(n_tasks).mapInArrow(reduce_partition, schema)
    if n_tasks * length * np.dtype(dtype).itemsize > _COLLECTED_PARTIAL_BYTES:
        slices = slices.groupBy("start").applyInArrow(sum_slices, schema)
    total = np.zeros(length, total_dtype)
    with shuffle_cleanup(df.sparkSession):
        # Spark reads the cleanup setting when a DataFrame is created, not when it is executed.
        for start, slice_bytes in slices.select("*").collect():
            total[start : start + _SLICE_NUMBERS] += np.frombuffer(slice_bytes, dtype)
    trim_driver_memory(df.sparkSession)
    return total


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
