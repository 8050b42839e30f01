"""Jobs over a folder of tables, each stored as ``<name>.parquet``.

Every job takes (spark, folder), reads whole tables and returns a DataFrame.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_tokens, conversation_trie, language, license_scan, near_duplicates, packing, quality_rules, ranked_search, repeated_passages, secret_scan, token_counts, top_products, url_rules

#: What pages may be used, by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents; the others are ``held_out``."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: how many of each written form, and where all of them are."""

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    docs = table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("spans"))
    written = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return docs.select("doc_id", *map(number, secret_scan.FORMS), F.sha2(joined(written), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_rules.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector, in steps of 1/256."""
    rows = top_products.usable(table(spark, folder, "embeddings"), "embedding")
    vectors = rows.select(F.col("vec_id").alias("id"), top_products.scaled("embedding", 256).alias("vector"))
    best = top_products.top_products(vectors.where("id % 50 = 0"), vectors, 5)
    return best.withColumnRenamed("id", "vec_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document and back: token count and digests of the ids and of the decoded bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return byte_tokens.round_trip(docs, byte_tokens.default_vocabulary()).drop("text")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 4096 tokens."""
    docs = table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.token_count(F.col("text"), token_counts.default_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of 2048 tokens: one row per piece, its ids as a checksum."""
    pieces = packing.pack(table(spark, folder, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether it is kept: by fixed limits, then by learned rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.learn(quality_rules.labelled_counts(docs, table(spark, folder, "labels")))
    counts = quality_rules.with_counts(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", *quality_rules.COUNTS, failed.alias("base_failed"), (~failed & rules.good()).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles, each with the one document to keep."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), quality_rules.SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def grow_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, each rebuilt with up to five turns from the first of its hundred."""
    base = F.expr("conv_id - conv_id % 100")
    head = F.crc32(F.col("conv_id").cast("string")) % 6
    return conversation_trie.prefix_trie(table(spark, folder, "conversations"), base, head, most=5)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences per document: phrases that name one, and notices of which a block holds four fifths of the words."""
    row = F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("row")
    docs = table(spark, folder, "documents").select("doc_id", "text", *row)
    notices = license_scan.similar_blocks(docs).groupBy("id", "row").agg(F.collect_set("label").alias("found"), F.max("score").alias("share"))
    every = license_scan.with_phrases(docs).drop("text").join(notices, ["id", "row"], "left")
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return every.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
