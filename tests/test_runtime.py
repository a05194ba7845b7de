import re
import time
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from millrace import cli, runtime
from tests.support import assert_rows, get_executed_plan


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df, row_count = runtime.materialize_counted(session.range(3))
    assert row_count == 3 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_release_deletes_only_files_materialized_by_current_run(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_df = runtime.materialize(external_df)
    materialized_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    assert materialized_file.exists()
    runtime.release(external_df, materialized_df)
    assert not materialized_file.exists()
    assert_rows(external_df, [(0,), (1,)])


def test_materialize_bucketed_preserves_session_state(spark):
    before = (
        spark.conf.get(runtime._SHUFFLE_CLEANUP),
        spark.sparkContext.getCheckpointDir(),
        spark.catalog.listTables(),
    )
    runtime.run_concurrently(
        spark,
        lambda row_count: runtime.materialize_bucketed(spark.range(row_count), "id"),
        [1, 2, 3],
    )
    after = (
        spark.conf.get(runtime._SHUFFLE_CLEANUP),
        spark.sparkContext.getCheckpointDir(),
        spark.catalog.listTables(),
    )
    assert after == before


def test_join_does_not_shuffle_bucketed_table(spark, many_partitions):
    joined = runtime.materialize_bucketed(spark.range(100), "id").join(
        spark.range(0, 100, 25), "id"
    )
    assert get_executed_plan(joined).count("Exchange") == 1
    assert_rows(joined, [(0,), (25,), (50,), (75,)])


@pytest.mark.parametrize("length", [3, 400_000])
def test_sum_over_tasks_aggregates_whole_and_sliced_vectors(spark, length):
    def compute_partial_sum(batches):
        return np.arange(length) * float(sum(len(batch) for batch in batches))

    assert (
        runtime.sum_over_tasks(
            spark.range(0, 5, numPartitions=8), compute_partial_sum, length
        )
        == 5 * np.arange(length)
    ).all()


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_cli_arguments_match_job_signature():
    arguments = cli.build_parser().parse_args(
        "gradient-descent in.csv out --rate 0.5 --steps 3 --by shop".split()
    )
    assert (
        vars(arguments).items()
        >= {
            "source": "in.csv",
            "rate": 0.5,
            "steps": 3,
            "by": "shop",
            "slope": 0,
        }.items()
    )


@pytest.mark.skipif(
    not Path("/proc/self/smaps").exists(),
    reason="native memory is trimmed on Linux only",
)
def test_materialize_returns_freed_driver_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid

    def get_rss_mb(addresses):
        mappings = re.findall(
            r"^(\w+)-(\w+) .*?^Rss: +(\d+)",
            Path(f"/proc/{pid}/smaps").read_text(),
            re.M | re.S,
        )
        return (
            sum(
                int(kb)
                for start, end, kb in mappings
                if any(
                    int(start, 16) <= address < int(end, 16) for address in addresses
                )
            )
            / 1024
        )

    # Interleave live and freed blocks so the allocator cannot release memory by shrinking the top of the heap.
    blocks = [platform.allocateMemory(100_000) for _ in range(2000)]
    for block in blocks:
        platform.setMemory(block, 1, 100_000)
    for block in set(blocks) - set(blocks[::20]):
        platform.freeMemory(block)
    time.sleep(1)
    before = get_rss_mb(blocks[::20])
    runtime.materialize(spark.range(1))
    after = get_rss_mb(blocks[::20])
    for block in blocks[::20]:
        platform.freeMemory(block)
    assert before - after > 100


def test_trim_driver_memory_shrinks_heap_on_cluster_and_preserves_jvm_options(
    spark, monkeypatch
):
    java_lang = spark._jvm.java.lang
    management_factory = java_lang.management.ManagementFactory
    bean_class = java_lang.Class.forName("com.sun.management.HotSpotDiagnosticMXBean")
    mbean_server = management_factory.getPlatformMBeanServer()
    jvm_runtime = java_lang.Runtime.getRuntime()
    diagnostic_bean = management_factory.newPlatformMXBeanProxy(
        mbean_server, "com.sun.management:type=HotSpotDiagnostic", bean_class
    )

    def get_heap_free_ratios():
        return [
            diagnostic_bean.getVMOption(f"{bound}HeapFreeRatio").getValue()
            for bound in ("Min", "Max")
        ]

    java_lang.StringBuffer(600_000_000).trimToSize()
    jvm_runtime.gc()
    heap_before = jvm_runtime.totalMemory()
    ratios_before = get_heap_free_ratios()
    runtime.trim_driver_memory(spark.newSession())
    assert jvm_runtime.totalMemory() > 0.75 * heap_before
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    runtime.trim_driver_memory(spark.newSession())
    assert (
        jvm_runtime.totalMemory() < 0.75 * heap_before
        and get_heap_free_ratios() == ratios_before
    )
