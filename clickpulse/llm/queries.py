"""The corpus operators applied to whole tables, one function of (session, table folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (decontamination, language, licences, mixing, neighbours, passages, pseudonyms, secrets, simhash,
                            substrings, tokens, whitening)


#: Links pseudonyms across runs of the query; jobs on real data pass a secret key of their own.
OPEN_KEY = b"pseudonyms of the sample tables"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts and places by kind, and how many are live or mere examples.

    The source owns a document, and each document stands for a repository.
    """
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    sure = F.filter("secrets", lambda s: s["place"] < len(secrets.PATTERNS))
    of_kind = lambda kind: lambda s: s["kind"] == kind
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    return found.select(
        "doc_id", *[count(of_kind(k)).alias(f"n_{k}") for k in secrets.PATTERNS],
        F.sha2(secrets.listed(sure), 256).alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_example"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item's shingles they hold."""
    found = decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_hash")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices that each document states."""
    return licences.stated_licences(licences.scan_licences(_table(spark, folder, "documents")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.learn(documents, usable=~held_out)
    return (language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model, ("doc_id", "held_out")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur again are removed."""
    return passages.remove_passages(_table(spark, folder, "documents"), texts=False)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur again are removed."""
    return substrings.remove_substrings(_table(spark, folder, "documents"), texts=False)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal numbers and dates replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), OPEN_KEY)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector along the eight directions in which all vectors vary most, scaled to variance 1."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the bytes they decode to.

    ``ranks`` is the path of the rank file, by default the multilingual one of the tokenizer folder.
    """
    tokenizer = tokens.Tokenizer(spark, ranks or tokens.rank_file("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, folder, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))
    return decoded.select("doc_id", tokens.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
