"""Collect runtime metrics from the driver JVM.

PySpark has no API for task events, heap usage or CPU load, so those Py4J calls are isolated here.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

from seqforge.sources import files

_EVENT_LOG_CONF = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.logBlockUpdates.enabled": "true",
}
_FLUSH_TIMEOUT_MS = 600_000


@contextmanager
def event_log(spark: SparkSession, folder: str) -> Iterator[None]:
    """Write a Spark event log to `folder` while the context is active.

    Works whether or not event logging is enabled for the session.
    """
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key, value in _EVENT_LOG_CONF.items():
        conf.set(key, value)
    log_uri = _get_jvm_class(spark, "java.net.URI")(files.make_folder(spark, folder))
    listener = _get_jvm_class(spark, "org.apache.spark.scheduler.EventLoggingListener")(
        "run-0", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(_FLUSH_TIMEOUT_MS)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


def read_resources(spark: SparkSession) -> dict[str, float]:
    """Return heap sizes (bytes) and CPU loads (0 to 1), keyed by `resource_samples` column name."""
    runtime = _get_jvm_class(spark, "java.lang.Runtime").getRuntime()
    os_bean = _get_jvm_class(
        spark, "java.lang.management.ManagementFactory"
    ).getOperatingSystemMXBean()
    # The bean's implementation class is not open to reflection, so use its interface's methods.
    interface = _get_jvm_class(spark, "java.lang.Class").forName(
        "com.sun.management.OperatingSystemMXBean"
    )
    return {
        "heap_total": runtime.totalMemory(),
        "heap_free": runtime.freeMemory(),
        "heap_max": runtime.maxMemory(),
        "process_cpu": interface.getMethod("getProcessCpuLoad", None).invoke(
            os_bean, None
        ),
        "system_cpu": interface.getMethod("getCpuLoad", None).invoke(os_bean, None),
    }


def get_executor_count(spark: SparkSession) -> int:
    """Return the number of currently registered executors, excluding the driver."""
    return len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
