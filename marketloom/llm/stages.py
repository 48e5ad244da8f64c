"""Prepare shared executors for the next job."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketloom.llm.tasks import configure_arrow_batch_size


def release_executor_memory(spark: SparkSession) -> None:
    """Free as much executor memory as possible for the next stage's Python workers.

    The JVM retains heap allocated for a large shuffle until a full garbage collection, so this runs one task per
    core to request one. This is best effort: an executor that receives no task keeps its heap.
    """
    configure_arrow_batch_size(spark)
    num_cores = spark.sparkContext.defaultParallelism
    gc_call = F.reflect(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(num_cores, numPartitions=num_cores).select(gc_call).write.save(
        format="noop", mode="overwrite"
    )
