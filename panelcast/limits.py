"""Size thresholds that select an execution strategy without affecting results. Each has a Spark config override."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Series with at most this many rows are never split.
MAX_UNSPLIT_ROWS = Limit("spark.panelcast.series.uncutRows", 20_000)

# Lookup tables above this size use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Limit("spark.panelcast.lookup.broadcastBytes", 128 * 2**20)

# Up to this many labels are inlined in the query plan to avoid joining wide rows. Larger sets use a lookup table.
MAX_INLINE_LABELS = Limit("spark.panelcast.encoding.listedLabels", 512)

TREE_MEMORY_SETTING = "spark.panelcast.trees.memoryBytes"


def get_tree_memory_budget(spark: SparkSession) -> int:
    """Return the total memory budget for trees in bytes. Defaults to half of the driver's maximum JVM heap."""
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return Limit(TREE_MEMORY_SETTING, max_heap_bytes // 2).of(spark)
