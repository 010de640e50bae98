"""Quality rules for whole texts, and removal of lines that many documents of one host share.

Menus, footers and notices stand in document after document of the same host.
Each line is hashed in a normal form, the documents of the host that have it are
counted, and lines of more than ``MOST_DOCUMENTS`` of them are removed.  A
document that loses most of its text is rejected, and so is one that is short or
repeats itself.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.tables import read_table, stored

MOST_DOCUMENTS = 50
LEAST_LEFT = 0.5
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WORD = r"[^\x20\x09-\x0D]"


def _without(text: str, letters: str) -> Column:
    return F.translate(text, letters, "")


def text_measures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of ``text``.

    ``n_dup_lines`` are lines with a word that equal an earlier line.
    ``n_repeat_words`` are words in runs of ``WINDOW`` words that occur at least
    twice.  A run is known by its hash.  The runs are sorted only in texts where
    two are equal, so a text costs about as much as its length.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_WORD))
    measured = docs.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)),
        "_lines": F.transform(lines, lambda x: F.xxhash64(x)),
        "word_chars": F.length(_without("text", _SPACES)).cast("long"),
        "n_symbols": (F.length("text") - F.length(_without("text", _SYMBOLS))).cast("long"),
    })
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    runs = F.when(F.size("_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), run))
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": runs,
    }).drop("_words", "_lines")
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    measured = measured.withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)).drop("_runs")

    def again(x: Column, i: Column) -> Column:
        return x["run"].eqNullSafe(F.get("_placed", i - 1)["run"]) | x["run"].eqNullSafe(F.get("_placed", i + 1)["run"])

    starts = F.sort_array(F.transform(F.filter("_placed", again), lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["words"] + at + WINDOW - F.greatest(done["end"], at)).alias("words"), (at + WINDOW).alias("end")),
    )
    return measured.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("long")).drop("_placed")


def _host_lines(host: Column) -> Column:
    """The lines of ``text`` in order, each as its key within ``host`` (null without a word) and its letters."""
    plain = F.split(F.lower(F.regexp_replace("text", r"[\x20\x09\x0B-\x0D]+", " ")), "\n")
    return F.transform(plain, lambda x: F.struct(
        F.when(F.trim(x) != "", F.xxhash64(host, F.trim(x))).alias("line"), F.length(F.translate(x, " ", "")).alias("letters")
    ))


def judge_documents(docs: DataFrame, host: str, most_documents: int = MOST_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measure ``text``, remove lines common to a host and say which documents to keep.

    ``host`` names the column of the document's origin.  Lines are compared in
    lower case with single blanks.  One that stands in more than ``most_documents``
    documents of its host is removed wherever it occurs there.  Returns
    ``doc_id``, the measures of ``text_measures``, ``base_failed`` (too few or too
    many repeated words), ``n_removed_lines``, ``left`` (share of the letters that
    are left), ``kept`` (not failed, and ``left`` is at least ``least_left``) and
    ``text`` without the removed lines.

    A null text counts as empty and fails.  Documents with a null host share one
    host.  Each row is a document, also if its ``doc_id`` repeats; then the removed
    lines of rows with one id count together.  Rows without ``doc_id`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col(host).alias("host")).filter("doc_id is not null")
    lines = docs.select("doc_id", F.posexplode(_host_lines(F.col("host"))).alias("at", "x")).select("doc_id", "at", "x.*").filter("line is not null")
    lines = stored(lines, "host-lines")
    common = lines.groupBy("line", "doc_id").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("one").alias("documents")).filter(F.col("documents") > most_documents)
    removed = lines.join(common.select("line"), "line", "left_semi").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_removed_lines"), F.sum("letters").alias("removed_letters"), F.collect_set("at").alias("removed")
    )
    every = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(rest, lambda i: F.get(every, i)), "\n"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = text_measures(docs).join(removed, "doc_id", "left").withColumns({
        "base_failed": failed,
        "n_removed_lines": F.coalesce("n_removed_lines", F.lit(0)),
        "left": F.when(F.col("word_chars") > 0, 1 - F.coalesce("removed_letters", F.lit(0)) / F.col("word_chars")).otherwise(0.0),
        "text": text,
    })
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("left") >= least_left)).alias("kept"), "n_removed_lines", "left", "text",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with lines counted per source."""
    return judge_documents(read_table(spark, data_dir, "documents"), "source").drop("text")
