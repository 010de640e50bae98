"""Document fingerprints: bottom-k sketches of character shingles.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct shingles
of ``WIDTH`` characters.  Fingerprints of parts merge into the fingerprint of
the whole, and two of them estimate resemblance, containment and the number of
distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import identified, read_table
from velocast.llm.words import mix

WIDTH = 9
SIZE = 128
_BYTES = 6  # hashes of 48 bits
_SHIFT = np.uint64(64 - 8 * _BYTES)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def shingle_hashes(text: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """48-bit hash of each run of ``width`` characters; a shorter text is one shingle, an empty one has none."""
    if not len(text):
        return np.empty(0, np.uint64)
    width = min(width, len(text))
    n = len(text) - width + 1
    hashes = np.full(n, width, np.uint64)
    for i in range(width):
        hashes *= _BASE
        hashes += text[i : i + n]
    return mix(hashes) >> _SHIFT


def bottom(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes, sorted."""
    if len(hashes) > 16 * size:  # most hashes of a long text are far above the limit
        low = np.unique(hashes[hashes < np.uint64((1 << 8 * _BYTES) // len(hashes) * 4 * size)])
        if len(low) >= size:
            return low[:size]
    return np.unique(hashes)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Sketch of the union of two sketched sets."""
    return np.union1d(a, b)[:size]


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0 ** (8 * _BYTES) / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the union that both sets hold; two empty sets are alike."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True).sum() / len(union))


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first set that the second holds."""
    own = distinct_shingles(a, size)
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / own) if own else 1.0


def to_text(sketch: np.ndarray) -> str:
    """The sketch as text: six bytes a hash, base64."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, _BYTES)
    return np.pad(raw, ((0, 0), (8 - _BYTES, 0))).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to ``doc_id``.

    Equal texts have equal fingerprints; null counts as an empty text, whose
    fingerprint is empty.  Repeated rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [to_text(bottom(shingle_hashes(characters(t.as_py() or "")))) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(found, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def _next_to_each_other(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ``doc_id``, each followed by the one that comes after it.

    The order is descending and closes to a ring.  Each range gets a copy of
    the first document of the range after it, so texts move once and no task
    needs more than two documents at a time.  Only one id per range reaches the
    driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    splits = [-float("inf"), *sorted({0.0, *map(float, cuts or [])}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
    placed = ranges.transform(docs.withColumn("_place", F.col("doc_id").cast("double"))).withColumn("_range", F.col("_range").cast("int"))
    heads = sorted(placed.groupBy("_range").agg(F.max("doc_id")).collect())  # at most one row for each range
    after = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(after, "doc_id long, _host int")
    hosts = placed.join(F.broadcast(guests), "doc_id", "left")
    own = F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")))
    guest = F.when(F.col("_host").isNotNull(), F.array(F.struct(F.col("_host").alias("r"), F.lit(True).alias("guest")))).otherwise(F.array())
    spread = hosts.select("doc_id", "text", F.explode(F.concat(own, guest)).alias("_to"))
    spread = spread.select("doc_id", "text", F.col("_to.r").alias("range"), F.col("_to.guest").alias("guest"))
    return spread.repartition("range").sortWithinPartitions("range", "guest", F.desc("doc_id"))


def half_replaced(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited copy and with the next document.

    The edit replaces the last half of the text by as many characters from the
    start of the next document in descending ``doc_id`` order (all, if it has
    fewer; after the last comes the first).  ``docs`` has unique ``doc_id`` and
    ``text``; null counts as empty.  An empty text equals its edited text and
    any other empty text; it shares nothing with a text that is not empty.  Rows
    without ``doc_id`` are left out.
    """

    def row(text: np.ndarray, hashes: np.ndarray, after: np.ndarray, after_hashes: np.ndarray) -> tuple:
        half = len(text) // 2
        kept = len(text) - half
        edited = np.concatenate([text[:kept], after[:half]])
        if min(kept, len(after[:half])) >= WIDTH:  # only the shingles over the seam are new
            seam = shingle_hashes(edited[kept - WIDTH + 1 : kept + WIDTH - 1])
            new = np.concatenate([hashes[: kept - WIDTH + 1], seam, after_hashes[: len(edited) - kept - WIDTH + 1]])
        else:
            new = shingle_hashes(edited)
        a, b, c = bottom(hashes), bottom(new), bottom(after_hashes)
        digest = hashlib.sha256(edited.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")).hexdigest()
        return len(text), digest, to_text(a), to_text(b), resemblance(a, b), resemblance(a, c)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = characters(batch["text"][i].as_py() or "")
                now = (batch["doc_id"][i].as_py(), text, shingle_hashes(text), batch["range"][i].as_py(), batch["guest"][i].as_py())
                if before is not None and before[3] == now[3] and not before[4]:
                    rows.append((before[0], *row(*before[1:3], *now[1:3])))
                before = now
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    docs = identified(docs)
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _next_to_each_other(docs).mapInArrow(run, schema)


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced copies."""
    return half_replaced(read_table(spark, data_dir, "documents"))
