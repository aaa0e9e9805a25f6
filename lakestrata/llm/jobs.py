"""Ready-made jobs over the landing tables ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``.

Each is a function of the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    url_filter,
    vector_codes,
    warc,
)
from lakestrata.llm.common import stored
from lakestrata.operators.joins import look_up
from lakestrata.session import new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words of them, and of which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, _table(spark, root, "benchmark")).drop("text")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays and the number of copies."""
    return exact_dedup.mark_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    return mixing.words_taken(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing every passage that stands earlier in the corpus takes from each document."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, root, "pages").select("page_id", "url", "html"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.scan(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good, and whether it is accepted."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels"))
    scored = quality.score(docs, model, drop=("text",))
    return scored.select("doc_id", "quality", (F.col("quality") >= quality.THRESHOLD).alias("accepted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniformly random order of all documents in 40 shards of equal row counts."""
    value = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(value) + 16).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(rows)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by what its aliases get."""
    pages = _table(spark, root, "pages")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, rule string")
    return url_filter.judge(pages, rules, url_filter.links(pages))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_groups(_table(spark, root, "documents"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The short code of every usable embedding, its error, and the error of all embeddings with its label."""
    coded, books = vector_codes.compress(_table(spark, root, "embeddings"))
    coded = stored(coded, "embedding-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("held"))
    return look_up(coded, labels, ["label"], "held").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    )


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to an archive, as the index of what was read back from it lists them."""
    archive = new_work_dir(spark, "page-archive")
    warc.write_archive(_table(spark, root, "pages"), archive)
    index = warc.capture_index(warc.read_archive(spark, archive))
    return index.select(
        warc.page_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of(F.col("refers_to")).cast("long").alias("refers_to"), "url_key", "intact",
    )
