"""Jobs ``job(spark, root)`` that read the corpus tables below ``root`` and run the operators on all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch.llm import (alignment, exact_dedup, line_dedup, manifest, near_dedup, neighbours, packing, pieces, pii,
                              sharding, token_files, toxicity)
from releasewatch.session import run_dir

TOXIC_FROM = 0.7
"""Documents with at least this score are called toxic."""

CAPACITY, END_ID = 1024, 2
"""Tokens in a training sequence, and the id that ends a document."""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in each document, and how much of each kind."""
    found = pii.with_personal_data(table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal_data", lambda s: s["kind"].isin(*pii.KINDS[:4]))
    return found.select("doc_id", *map(count, pii.KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, from labels of documents that aren't held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    classifier = toxicity.train(docs, table(spark, root, "labels"))
    return toxicity.with_score(docs, classifier, "score").select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that many sources share."""
    return line_dedup.without_boilerplate(table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), size=4, percent=80).drop("text_key")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.with_shards(rows, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digests of each document's ids, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", folder)
    ids = table(spark, root, "documents").select("doc_id", pieces.round_trip(F.col("text"), model).alias("found"))
    return ids.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(" ", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2("found.text", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those with the same text, by a digest index that starts empty."""
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "digest-index"))
    return index.add(table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Training sequences of at most CAPACITY tokens from whole documents, a row for each piece."""
    cut = packing.cut(docs, tokenizer_file("byte_bpe_50k.json", folder), END_ID, CAPACITY)
    return packing.with_sequences(cut.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), CAPACITY)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(table(spark, root, "documents"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each document's digests up to the dataset's root, and whether a copy without line ends still proves to belong to it.

    The copy of every document whose id has an even CRC-32 lost its line ends.
    """
    docs = table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    stripped = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = docs.select("doc_id", "source", manifest.leaf(*map(F.col, fields), F.col("text")).alias("leaf"),
                       F.when(stripped, manifest.leaf(*map(F.col, fields), F.translate("text", "\n", ""))).alias("copy"))
    found = manifest.manifest(rows, "source", "doc_id", "leaf").withColumn(
        "folded", manifest.folded(F.coalesce("copy", "leaf"), F.col("path")))

    def text(column: str):
        return F.lower(F.hex(column))

    return found.select("doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
                        manifest.proof(F.col("path")).alias("proof_sha256"), text("folded").alias("folded_root"),
                        (F.col("folded") == F.col("root")).alias("verified"))


def stored_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents written to token files, and what is read back from them."""
    path = run_dir(spark, "token-files")
    token_files.write(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder), END_ID, path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are in all of them."""
    return alignment.aligned(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder),
                             tokenizer_file("piece_bpe_32k.model", folder))
