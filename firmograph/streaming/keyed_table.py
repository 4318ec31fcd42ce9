"""A keyed table maintained by a streaming query as an append-only change log.

``foreachBatch`` hands every micro-batch to ``KeyedTable.append``, which adds the batch's rows to
the folder of its epoch. Readers read all folders at once and take, per key, the row of the
newest epoch, so a micro-batch costs a write of its own changes, not a rewrite of the table. A
micro-batch replayed after a failure has the same rows and the same epoch: it writes them once
more beside those that the failed attempt left, and the newest row per key stays the same, so
every input row takes effect exactly once. Nothing is deleted.

With the query's checkpoint in the same shared folder, a stopped stream resumes from
its last committed offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.sources.files import HadoopFiles

EPOCH = "_epoch"


class KeyedTable:
    """Change rows in folders ``_epoch=<number>/``.

    ``keys`` identify a row; ``initial`` (optional) holds the rows before the first
    micro-batch and is overridden key by key by the change log.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.initial = initial

    def changes(self) -> DataFrame:
        """All change rows, with their epoch."""
        schema = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        if not any(name.startswith(EPOCH) for name in HadoopFiles(self.spark, self.root).names(self.root)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def current(self) -> DataFrame:
        """Per key, the row of the newest epoch; keys never changed keep their ``initial`` row."""
        cols = [f.name for f in self.schema.fields]
        others = [c for c in cols if c not in self.keys]
        base = self.initial
        latest = self.changes().groupBy(*self.keys).agg(
            F.max(F.struct(EPOCH, *others)).alias("_row")) \
            .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)
        if base is None:
            return latest
        k = latest.select(*[F.col(c).alias(f"_k_{c}") for c in self.keys])
        cond = None
        for c in self.keys:
            term = base[c].eqNullSafe(k[f"_k_{c}"])
            cond = term if cond is None else cond & term
        kept = base.select(*cols).join(k, cond, "left_anti")
        return kept.unionByName(latest)

    def append(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function recording each micro-batch's rows as changes."""
        cols = [f.name for f in self.schema.fields]

        def apply(batch: DataFrame, epoch: int) -> None:
            batch.select(*cols).write.mode("append").parquet(f"{self.root}/{EPOCH}={epoch}")
        return apply


def start_drain(query_builder, checkpoint: str, sink: Callable[[DataFrame, int], None],
                output_mode: str = "update"):
    """Start a streaming query that processes the currently available input, then stops.

    Rerunning with the same checkpoint resumes where the last run committed.
    """
    return (query_builder.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def await_all(queries) -> None:
    """Wait for started drains; fail if any of them failed."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def drain(query_builder, checkpoint: str, sink: Callable[[DataFrame, int], None],
          output_mode: str = "update"):
    """Run one drain to completion (see ``start_drain``)."""
    q = start_drain(query_builder, checkpoint, sink, output_mode)
    await_all([q])
    return q
