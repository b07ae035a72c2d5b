"""Reports over a folder of tables that apply the training-data operators with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import alignment, credentials, decontamination, likelihood, mixing, pages, personal, phrases, \
    quality, simhash, tokens, topk
from feedscope.session import scratch_dir
from feedscope.sources.tables import read_table


def _held_out(folds: int) -> Column:
    """Rows kept from training: those whose id's CRC-32 leaves remainder 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are not used."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(3))
    model = quality.train_quality(docs, labels)
    return docs.select("doc_id", _held_out(3).alias("held_out"), quality.quality_score(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the best window."""
    return decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts, the spans, and a digest of those that plain rules find."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", credentials.secret_spans(*credentials.learn(docs)).alias("found"))
    return found.select("doc_id", *[_count("found", k).alias(f"n_{k}") for k in credentials.KINDS],
                        F.sha2(_listed(F.filter("found", lambda s: s.kind != "learned")), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from every document, with its source's size and target."""
    rows, pieces = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixing.taken_words(rows, pieces).select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all vectors."""
    vectors = topk.quantised(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return topk.search(topk.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return read_table(spark, tables_dir, "pages").select("page_id", "url", pages.extracted_text("html").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048; ``TOKENIZER_DIR`` names the vocabularies."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_table(spark, tables_dir, "documents") \
        .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                tokens.token_count(path).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 2048)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, the spans, and a digest of the firm kinds."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal.personal_spans().alias("found"))
    return found.select("doc_id", *[_count("found", k).alias(f"n_{k}") for k in personal.KINDS],
                        F.sha2(_listed(F.filter("found", lambda s: s.kind.isin(*personal.FIRM))), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under models trained on the documents that are not held out."""
    scored = likelihood.text_likelihood(read_table(spark, tables_dir, "documents"), ~_held_out(5))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that belong together most, for each language of the documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document; ``TOKENIZER_DIR`` names the vocabularies."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                    os.path.join(vocabularies, "byte_bpe_50k.json"),
                                    os.path.join(vocabularies, "piece_bpe_32k.model"))
    path = f"{scratch_dir(spark, 'alignment')}/documents"
    aligned.select(F.monotonically_increasing_id().alias("line"), "row.doc_id", "n_a", "n_b", "n_groups", "n_links", "links",
                   F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")).write.parquet(path)
    aligned = spark.read.parquet(path)
    support = f"{path}-support"
    alignment.link_support(aligned).write.parquet(support)
    scores = alignment.supported_links(aligned, spark.read.parquet(support), "line")
    return aligned.join(scores, "line", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
