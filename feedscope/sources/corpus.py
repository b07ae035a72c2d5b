"""The topic model's training corpus: UTF-8 text, one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import trim_text


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, text)``: one trimmed document per line, numbered from 0 in file order.

    Lines are read with the splittable text reader. Each row is tagged with
    its file, split start and position within the split; sorting by that key
    and numbering with ``zipWithIndex`` gives stable, contiguous line numbers
    without funnelling the corpus through one task.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("f"),
                                         F.col("_metadata.file_block_start").alias("b"), "value")
    tagged = spark.createDataFrame(
        lines.rdd.zipWithIndex().map(lambda r: (r[0][0], r[0][1], r[1], r[0][2])),
        "f string, b long, i long, text string")
    ordered = tagged.orderBy("f", "b", "i").select("text")
    numbered = spark.createDataFrame(ordered.rdd.zipWithIndex().map(lambda r: (r[1], r[0][0])),
                                     "line_no long, text string")
    return numbered.withColumn("text", trim_text(F.col("text")))


def write_corpus(docs: DataFrame, path: str, text_col: str = "text", order_col: str = "line_no") -> None:
    """Write one document per line in ``order_col`` order; embedded line breaks become spaces."""
    (docs.orderBy(order_col)
     .select(F.regexp_replace(F.col(text_col), r"\r\n|\r|\n", " ").alias("value"))
     .write.mode("overwrite").text(path))
