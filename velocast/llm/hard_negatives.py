"""Hard negatives for contrastive training, from blocks of vectors along a Hilbert curve.

The vectors are written in the order of a Hilbert curve and cut into blocks, so
that a block's vectors are alike.  A block's zone map has the least and the greatest
value of each dimension.  Interval arithmetic turns it into limits on the scores
that an anchor can reach in the block, and an anchor's search for a range of scores
reads only the blocks whose limits meet the range.  The anchor's own block is searched first:
what it holds raises the lower end of the range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.llm.tables import read_table, stored

POSITIVES = 5
NEGATIVES = 10
WINDOW_PERCENT = (30, 90)
SCALE = 256
LARGEST = 1 << 26
BLOCK_BITS = 11
GROUP = 2_048
CURVE_BITS = 2


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def curve_places(points: np.ndarray, bits: int) -> list[bytes]:
    """Places on a Hilbert curve of rows of whole numbers below ``2**bits``, as keys that sort like the curve.

    Undoes the rotations and reflections of the curve from the coarsest bit to the
    finest (Skilling 2004), for all rows at once.
    """
    x = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for row in x:
            turned = (row & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(turned, below, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)]


def _placed(vectors: DataFrame) -> DataFrame:
    """Add each vector's place on the curve: every dimension is cut into quarters by the vector's own spread."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"])
            if values.shape[1]:
                edge = 0.67 * np.sqrt((values**2).mean(axis=1, keepdims=True))
                cells = (values >= -edge).astype(np.int64) + (values >= 0) + (values >= edge)
                places = curve_places(cells, CURVE_BITS)
            else:
                places = [b""] * len(values)
            yield batch.append_column("place", pa.array(places, pa.binary()))

    return vectors.mapInArrow(run, "vec_id long, label long, vector array<int>, place binary")


def _zones(blocks: DataFrame) -> DataFrame:
    """``low`` and ``high`` of each dimension for each block."""

    def limits(table: pa.Table) -> pa.Table:
        low, high = (_matrix(table[c]) for c in ("low", "high"))
        out = [pa.array([f(x, axis=0)]) for f, x in ((np.min, low), (np.max, high))]
        return pa.table([table["block"].slice(0, 1), *out], ["block", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a block may go on in the next batch or task
            own = batch["block"].to_numpy()
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
            for begin, end in zip(starts, np.append(starts[1:], len(own))):
                part = batch["vector"].slice(begin, end - begin)
                yield from limits(pa.table({"block": batch["block"].slice(begin, end - begin), "low": part, "high": part})).to_batches()

    schema = "block long, low array<double>, high array<double>"
    return blocks.select("block", "vector").mapInArrow(run, schema).groupBy("block").applyInArrow(limits, schema)


def _copies(of: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long")))


def _group(key: str, of: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(of))


class _Search:
    """Finds the best vectors of score ranges; ``asked`` has ``anchor_id``, ``range``, ``label``, ``vector``, ``low``, ``high`` and ``block``, the anchor's own."""

    def __init__(self, vectors: DataFrame):
        place = _placed(vectors)
        ordered = place.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
        # row numbers of a task follow each other, so neighbours share a block
        self.blocks = stored(ordered.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), "vector-blocks")
        self.zones = stored(_zones(self.blocks), "zone-maps")
        self.pages = max(1, -(-self.zones.count() // GROUP))

    def best(self, asked: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The ``most`` highest scores of each range, with ``place`` from 1; equal scores by ascending ``vec_id``."""
        parts = max(1, -(-asked.count() // GROUP))
        own = self._meet(asked, same_label, most, 1).filter(F.col("place") == most)
        raised = asked.join(own.select("anchor_id", "range", "score"), ["anchor_id", "range"], "left")
        raised = raised.withColumn("low", F.greatest("low", "score")).select(asked.columns)
        return self._meet(self._blocks_to_read(raised, parts), same_label, most, parts)

    def _blocks_to_read(self, asked: DataFrame, parts: int) -> DataFrame:
        """``asked`` once for each block that can hold a score of the range."""

        def choose(zones: pa.Table, asked: pa.Table) -> pa.Table:
            asked = asked.combine_chunks()
            if not len(zones) or not len(asked):
                return asked.slice(0, 0).select(names)
            anchors = _matrix(asked["vector"])
            low = _matrix(zones["low"], anchors.shape[1])
            high, anchors = _matrix(zones["high"], low.shape[1]), _matrix(asked["vector"], low.shape[1])
            up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
            slack = 1 + 1e-12 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
            least, most = up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack
            row, block = np.nonzero((most >= asked["low"].to_numpy()[:, None]) & (least <= asked["high"].to_numpy()[:, None]))
            chosen = asked.take(pa.array(row))
            return chosen.set_column(chosen.column_names.index("block"), "block", zones["block"].combine_chunks().take(pa.array(block))).select(names)

        names = asked.columns
        left = self.zones.withColumns({"page": _group("block", self.pages), "part": _copies(parts)})
        right = asked.withColumns({"page": _copies(self.pages), "part": _group("anchor_id", parts)})
        return left.groupBy("page", "part").cogroup(right.groupBy("page", "part")).applyInArrow(choose, asked.schema)

    def _meet(self, asked: DataFrame, same_label: bool, most: int, parts: int) -> DataFrame:
        """Score the asked ranges in the blocks they name."""

        def search(block: pa.Table, asked: pa.Table) -> pa.Table:
            found = [np.empty(0, np.int64)] * 4
            if len(block) and len(asked):
                asked = asked.combine_chunks()
                anchors = _matrix(asked["vector"])
                vectors = _matrix(block["vector"], anchors.shape[1])
                anchors = _matrix(asked["vector"], vectors.shape[1])
                if np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0) * vectors.shape[1] >= 2.0**53:
                    vectors, anchors = vectors.astype(np.int64), anchors.astype(np.int64)
                ids, anchor = block["vec_id"].to_numpy(), asked["anchor_id"].to_numpy()
                for at in range(0, len(asked), 256):
                    few = slice(at, at + 256)
                    scores = (anchors[few] @ vectors.T).astype(np.int64)
                    fits = (asked["label"].to_numpy()[few, None] == block["label"].to_numpy()) == same_label
                    fits &= (scores >= asked["low"].to_numpy()[few, None]) & (scores <= asked["high"].to_numpy()[few, None])
                    row, column = np.nonzero(fits & (anchor[few, None] != ids))
                    score = scores[row, column]
                    order = np.lexsort((ids[column], -score, row))
                    row, column, score = row[order], column[order], score[order]
                    keep = np.arange(len(row)) - np.searchsorted(row, row) < most
                    row, column = row[keep] + at, column[keep]
                    found = [np.append(x, y) for x, y in zip(found, (anchor[row], asked["range"].to_numpy()[row], ids[column], score[keep]))]
            return pa.table(found, ["anchor_id", "range", "vec_id", "score"])

        left = self.blocks.withColumn("part", _copies(parts))
        right = asked.withColumn("part", _group("anchor_id", parts))
        met = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, "anchor_id long, range long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
        return met.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW_PERCENT) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's best of its own label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components count as whole
    numbers, ``floor(SCALE * x)``, and a score is the inner product with the anchor.
    Anchors are the rows for which ``anchors`` holds; its positives are the best rows of its
    label.  A positive's negatives are the best rows of other labels with scores
    within ``window`` percent of the positive's.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``; equal scores by ascending id.

    Rows take no part if id, label or vector is null, or if a component is null, not
    finite or, as a whole number, ``LARGEST`` or more in size.  Shorter vectors count
    as if they ended in zeros.  Of rows with one id the one with the least label,
    then vector, counts.  A positive with a negative score has no negatives.
    """
    whole = F.transform("embedding", lambda x: F.floor(SCALE * F.when(F.abs(x.cast("double")) < LARGEST / SCALE, x.cast("double"))).cast("int"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    search = _Search(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*"))

    asked = search.blocks.filter(anchors).withColumnRenamed("vec_id", "anchor_id")
    limits = {"range": F.lit(0).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    best = stored(search.best(asked.withColumns(limits), True, positives), "positives")
    best = best.select("anchor_id", F.col("place").cast("long").alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = window
    limits = {"low": F.expr(f"({low} * positive_score + 99) div 100"), "high": F.expr(f"{high} * positive_score div 100")}
    ranges = asked.join(best.filter("positive_score >= 0").withColumns(limits), "anchor_id").drop("positive_id", "positive_score")
    found = search.best(stored(ranges, "score-ranges"), False, negatives)
    return found.join(best, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one as noise."""
    vectors = read_table(spark, data_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
