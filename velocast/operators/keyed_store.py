"""A merge-on-read table keyed by a set of columns, kept in the shared folder.

Upserts write rows, tagged with their batch id, into a new attempt folder,
then commit each batch with an empty marker file whose name carries the
commit sequence, the batch id and the attempt.  A reader takes, for every
batch, the rows of its latest committed attempt (a join with the commit list,
which is one row per commit and broadcast) and reduces all of them by key.  That
gives the properties the table jobs need on any shared file store:

* an upsert that stops halfway leaves no marker and is invisible;
* re-running a batch commits a new attempt that hides the old one, so a
  repeated merge changes nothing;
* an upsert writes only its own rows, never the whole table;
* many batches can be written by one Spark job and committed one by one in
  order, so a long series of small merges costs one write, not one per batch.

How rows with the same key are reduced is the caller's choice: the latest
version by an ordering, or the row of the latest commit (``_seq``).

``compact`` folds everything committed so far into one snapshot batch (rows
combined by key, same shape as stored rows), so readers of a long-running
stream scan one snapshot plus the batches after it, not every epoch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
_SEP = "__"
_SNAPSHOT = "snapshot-"
_BLOCK = 1000


class KeyedStore:
    """Committed batches of rows under ``root``, reduced by ``reduce_fn`` when read."""

    def __init__(self, spark: SparkSession, root: str, reduce_fn: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reduce_fn = reduce_fn
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _list(self, rel: str) -> list[str]:
        folder = self._path(f"{self.root}/{rel}")
        if not self._fs.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(folder))

    def _markers(self, from_seq: int = 0) -> list[tuple[int, str, str]]:
        """Commit markers with sequence >= ``from_seq``; markers sit in folders of
        ``_BLOCK`` sequences, so a reader after a snapshot lists only recent blocks."""
        out = []
        for block in self._list("commits"):
            if (int(block) + 1) * _BLOCK <= from_seq:
                continue
            for name in self._list(f"commits/{block}"):
                seq, batch, attempt = name.split(_SEP)
                if int(seq) >= from_seq:
                    out.append((int(seq), batch, attempt))
        return sorted(out)

    def _next_seq(self) -> int:
        blocks = self._list("commits")
        if not blocks:
            return 0
        names = self._list(f"commits/{blocks[-1]}")
        return max(int(n.split(_SEP)[0]) for n in names) + 1 if names else int(blocks[-1]) * _BLOCK

    def _commit(self, seq: int, batch: str, attempt: str) -> None:
        name = f"{seq:010d}{_SEP}{batch}{_SEP}{attempt}"
        self._fs.create(self._path(f"{self.root}/commits/{seq // _BLOCK:07d}/{name}"), False).close()
        if batch.startswith(_SNAPSHOT):
            self._fs.create(self._path(f"{self.root}/snapshots/{name}"), False).close()

    def committed(self) -> dict[str, tuple[int, str]]:
        """Batch id -> (commit sequence, attempt) of its latest commit, snapshots left out."""
        return {batch: (seq, attempt) for seq, batch, attempt in self._markers() if not batch.startswith(_SNAPSHOT)}

    def _live(self) -> dict[str, tuple[int, str]]:
        """The batches a reader needs: the latest snapshot and the commits after what it covers."""
        snapshots = self._list("snapshots")
        covered = -1
        if snapshots:
            covered = int(snapshots[-1].split(_SEP)[1][len(_SNAPSHOT) :])
        return {batch: (seq, attempt) for seq, batch, attempt in self._markers(covered + 1)}

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Fold every live batch into one snapshot; ``combine`` reduces stored rows by
        key and keeps their shape, so later batches still reduce with the snapshot."""
        covered = self._next_seq() - 1
        if covered < 0:
            return
        rows = combine(self.rows()).drop(BATCH, "_seq")
        self.upsert(f"{_SNAPSHOT}{covered:010d}", rows)

    def write_batches(self, rows: DataFrame, order: Sequence[str], stop_after: int | None = None) -> int:
        """Write ``rows`` (with a ``_batch`` column) in one job, then commit the
        batches of ``order`` one by one; stop after ``stop_after`` commits.

        Returns the number of batches committed."""
        attempt = uuid.uuid4().hex[:12]
        rows.write.mode("errorifexists").parquet(f"{self.root}/batches/{attempt}")
        seq = self._next_seq()
        done = 0
        for batch in order:
            if stop_after is not None and done >= stop_after:
                break
            self._commit(seq, batch, attempt)
            seq += 1
            done += 1
        return done

    def upsert(self, batch_id: str, rows: DataFrame) -> None:
        """Write and commit ``rows`` as batch ``batch_id``."""
        self.write_batches(rows.withColumn(BATCH, F.lit(batch_id)), [batch_id])

    def rows(self) -> DataFrame | None:
        """The rows of every batch's latest committed attempt, with its ``_seq``."""
        live = self._live()
        if not live:
            return None
        commits = self.spark.createDataFrame(
            [(batch, attempt, seq) for batch, (seq, attempt) in live.items()],
            f"{BATCH} string, _attempt string, _seq long",
        )
        parts = [
            self.spark.read.parquet(f"{self.root}/batches/{attempt}").withColumn("_attempt", F.lit(attempt))
            for attempt in sorted({a for _, a in live.values()})
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # one row per committed batch: small next to the data, so it is broadcast
        return union.join(F.broadcast(commits), [BATCH, "_attempt"]).drop("_attempt")

    def read(self) -> DataFrame | None:
        raw = self.rows()
        return None if raw is None else self.reduce_fn(raw)
