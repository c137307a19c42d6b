"""Removing runs of lines that stand earlier in the corpus, with DataFrame functions only.

A line goes if it lies in a run of ``RUN`` lines that also starts earlier: in a
document with a smaller id, or further ahead in the same one. One line, or two in a
row, are enough if they hold ``ENOUGH`` words: such a passage is no chance repeat.

Each window of
``RUN`` line hashes is marked by its least hash (winnowing), so equal runs have
equal marks and neighbouring windows mostly share theirs. Only windows around a
mark that stands at two places are compared whole, on both sides of the mark, and
neighbouring matches make up the run that goes.

Odd input: a null text has no lines and stays null; a text with fewer lines than a
run stays as it is unless they hold enough words; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.llm.tables import documents

RUN = 3
ENOUGH = 50  # words that make a shorter run count
WORD = r"[^ \t\n\x0B\f\r]+"

REPEATED_LINES_SQL = r"""
with lines as (
    select doc_id, unnest(string_split(text, chr(10))) as line, generate_subscripts(string_split(text, chr(10)), 1) as spot
    from documents where text is not null
), counted as (
    select *, len(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) as words from lines
), runs as (
    select doc_id, spot, line, words, words + lead(words, 1) over d as both_words, lead(line, 1) over d as second, lead(line, 2) over d as third, count(*) over (partition by doc_id) as n
    from counted window d as (partition by doc_id order by spot)
), later as (
    select doc_id, spot, 3 as size from runs where spot + 2 <= n
    qualify row_number() over (partition by line, second, third order by doc_id, spot) > 1
    union all
    select doc_id, spot, 2 from runs where both_words >= 50
    qualify row_number() over (partition by line, second order by doc_id, spot) > 1
    union all
    select doc_id, spot, 1 from runs where words >= 50
    qualify row_number() over (partition by line order by doc_id, spot) > 1
), gone as (select distinct doc_id, spot + step as spot from later, (select unnest([0, 1, 2]) as step) where step < size)
select d.doc_id, coalesce(n_lines, 0) as n_lines, coalesce(n_removed, 0) as n_removed, kept as text
from documents d left join (
    select l.doc_id, count(*) as n_lines, count(g.spot) as n_removed,
           coalesce(string_agg(line, chr(10) order by l.spot) filter (g.spot is null), '') as kept
    from lines l left join gone g using (doc_id, spot) group by l.doc_id
) using (doc_id)
"""


def _wordy_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): repeats of runs shorter than ``RUN`` that hold enough words."""
    lines = F.split("text", "\n", -1)
    words = F.transform(lines, lambda line: F.regexp_count(line, F.lit(WORD)))
    docs = docs.where("doc_id is not null").select("doc_id", F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"), words.alias("words"))

    def runs(size):
        total = lambda i: sum((F.get("words", i + step) for step in range(1, size)), F.get("words", i))
        run = lambda _, i: F.struct((i + 1).alias("low"), (i + size).alias("high"), F.xxhash64(F.lit(size), F.slice("hashes", i + 1, size)).alias("key"), total(i).alias("words"))
        return F.filter(F.transform("hashes", run), lambda run: run["words"] >= ENOUGH)

    found = docs.select("doc_id", F.inline(F.concat(*(runs(size) for size in range(1, RUN)))))
    place = F.struct("doc_id", "low")
    first = found.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("key", "first")
    return found.join(first, "key").where(place > F.col("first")).select("doc_id", "low", "high")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_removed, text): each document without its later repeated runs."""
    docs = docs.select("doc_id", "text")
    hashes = F.transform(F.split("text", "\n", -1), lambda line: F.xxhash64(line))
    windows = docs.select("doc_id", hashes.alias("hashes")).where(F.size("hashes") >= RUN)

    def window(start):
        lines = F.slice("hashes", start, RUN)
        return F.struct(start.alias("at"), F.array_min(lines).alias("mark"), (start + F.array_position(lines, F.array_min(lines))).alias("mark_at"), F.xxhash64(lines).alias("key"))

    starts = F.sequence(F.lit(1), F.size("hashes") - (RUN - 1))
    windows = windows.select("doc_id", F.inline(F.transform(starts, window)))
    place = F.struct("doc_id", "mark_at")
    marks = windows.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("mark")
    around = windows.join(marks, "mark").select("doc_id", "at", "key")
    first = around.groupBy("key").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    later = around.join(first, "key").where(F.struct("doc_id", "at") > F.col("first"))

    # Neighbouring windows differ from their row number by the same amount.
    island = F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at"))
    runs = later.select("doc_id", "at", island.alias("island")).groupBy("doc_id", "island").agg(F.min("at").alias("low"), (F.max("at") + RUN - 1).alias("high"))
    runs = runs.select("doc_id", "low", "high").unionByName(_wordy_repeats(docs))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("runs"))

    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.exists("runs", lambda run: (i + 1).between(run["low"], run["high"])))
    result = docs.join(runs, "doc_id", "left").withColumn("kept", F.when(F.col("runs").isNull(), lines).otherwise(kept))
    count = lambda column: F.when(F.col("text").isNull(), 0).otherwise(column).cast("long")
    return result.select("doc_id", count(F.size(lines)).alias("n_lines"), count(F.size(lines) - F.size("kept")).alias("n_removed"), F.array_join("kept", "\n").alias("text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines removed as repeats of earlier runs, and the text that is left."""
    return remove_repeated_lines(documents(spark, folder))
