"""Jobs over text: word counts of the document corpus and raw sensor-line shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.running import Agg, chunk_of, running
from clickpulse.sources.sensor_lines import comma_fields
from clickpulse.sources.tables import read_table

#: Documents per chunk of the running word count.
DOC_CHUNK = 1 << 12


def words(text: Column) -> Column:
    """The words of ``text``: pieces between single U+0020 spaces, empty pieces dropped."""
    return F.filter(F.split(text, " ", -1), lambda w: w != F.lit(""))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over all documents."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return (docs.select(F.explode(words(F.col("text"))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each word at every occurrence, documents in id order.

    The running count per word is taken in two levels over chunks of
    document ids, so a very common word is split over many tasks.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    occ = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word"))
    out = running(occ, ["doc_id", "pos"], [Agg("running_cnt", "count", F.lit(1))], by=["word"],
                  chunk=chunk_of("doc_id", DOC_CHUNK))
    return out.select("doc_id", F.col("pos").cast("int").alias("pos"), "word",
                      F.col("running_cnt").cast("long").alias("running_cnt"))


def line_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every raw sensor line in Unicode code points."""
    lines = read_table(spark, tables_dir, "sensor_lines")
    return lines.select("seq", F.char_length("line").cast("int").alias("len"))


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated field of each raw sensor line, trailing empties dropped."""
    lines = read_table(spark, tables_dir, "sensor_lines")
    return lines.select("seq", F.posexplode(comma_fields(F.col("line"))).alias("pos", "field")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "field")
