"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder) that returns what it keeps with
the columns of ``documents``; the last returns the pieces of packed sequences.
``run`` writes each stage's result as Parquet and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import language, near_duplicates, packing, repeated_passages, secret_scan
from dimflow.llm.columns import stored


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and ``n_chars`` to match where they have it."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those with no language given that are in no known one; name the missing languages.

    Where no document has a language there is none to know, and all with letters stay.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit(docs)
    if not model.languages:
        return docs
    known = docs.withColumn("__found", language.identify(F.col("text"), model)).where(F.col("lang").isNotNull() | (F.col("__found.score") >= 0.5))
    return known.withColumn("lang", F.coalesce("lang", "__found.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of copies that share 80% of their shingles, and one of each repeated row.

    Documents without an id come last; texts without words are copies of none.
    """
    # An id may come with several texts, or be missing, so rows are grouped by id and text.
    rows = docs.withColumn("__row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    found = near_duplicates.group_near_duplicates(rows.select("__row", "text"), key="__row", percent=80)
    groups = found.groupBy(F.col("doc_id").alias("__row")).agg(F.min("component_id").alias("component"))
    ids = rows.groupBy("__row").agg(F.min("doc_id").alias("id"))
    first = groups.join(ids, "__row").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has already; a null text stays null, and no row is dropped."""
    own = {c: f"__{c}" for c in docs.columns if c.lower() in ("n_words", "n_removed")}
    cut = repeated_passages.remove_repeats(docs.withColumnsRenamed(own)).drop("n_words", "n_removed")
    return with_text(cut.withColumnsRenamed({new: c for c, new in own.items()}), F.col("text")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of credentials; a null or empty text stays as it is, and no row is dropped."""
    found = docs.withColumn("__found", secret_scan.find_secrets(F.col("text")))
    return with_text(found, secret_scan.redact(F.col("text"), F.col("__found"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences of 2048 tokens; a null or empty text gives its end token alone."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
