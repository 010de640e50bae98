"""Intermediate tables, connected components and grouped Arrow batches."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few reads and not a long recomputation.
    """
    path = f"{job_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block once it has ended.

    The written table takes their place, so a chain of large steps needs the disk of one
    step at a time and not of all.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Re-cut batches sorted by integer ``keys`` so that no group is split; also gives the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(change)

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and all(batch[k][0] == batch[k][-1] == held[-1][k][-1] for k in keys):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = cut(table)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last), starts
        held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(cut(table), table.num_rows)


def in_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` over tables of whole groups of ``keys``; ``bounds`` tells where each group starts and ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            yield from work(table, bounds)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def in_blocks(df: DataFrame, group: str, member: str, most: int) -> DataFrame:
    """Spread groups of more than ``most`` rows over tasks that together see every pair.

    The members of a large group fall into blocks, and each two blocks meet in
    one task.  Adds ``left_block`` and ``right_block``; a small group has both 0.
    """
    sizes = stored(df.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1"), "group-sizes")
    blocks = F.ceil(F.col("_size") / F.lit(most)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    pairs = F.when(F.col("_blocks") == 1, F.array(F.struct(F.lit(0).alias("l"), F.lit(0).alias("r")))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda x: x != F.col("_own")),
            lambda x: F.struct(F.least(x, F.col("_own")).alias("l"), F.greatest(x, F.col("_own")).alias("r")),
        )
    )
    spread = df.join(sizes, group).withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_pair", F.explode(pairs))
    return spread.withColumns({"left_block": F.col("_pair.l"), "right_block": F.col("_pair.r")}).drop("_size", "_blocks", "_own", "_pair")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges ``a``, ``b``: each node with its smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the edges no longer change.  Self-loops and repeated edges are
    harmless.  Returns ``node``, ``component`` without nodes that are alone.
    """

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else pairs
        # written first: Spark splits a hot node's edges over tasks only if both sides of the join are plain shuffles
        least = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        joined = around.join(least, "a")
        out = joined.filter(F.col("b") > F.col("a")) if large else joined
        out = out.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return stored(out.filter("a <> b").distinct(), "edges")

    def mark(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.select(high, low).filter("a <> b").distinct(), "edges")
    before, now = None, mark(edges)
    while now != before:
        edges = star(star(edges, True), False)
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that have an id; others cannot be referred to."""
    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)
