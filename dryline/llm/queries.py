"""Corpus queries of ``(spark, location)`` over the tables under ``location``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryline.llm import (benchmark_overlap, bpe, filter_audit, html_text, language, licences, near_duplicates,
                         personal_data, quality_rules, resampling, token_counts, warc)
from dryline.llm.storage import written
from dryline.llm.text import read_table
from dryline.session import checkpoint_root

TOKEN_LIMIT = 4096


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The article text of every page, with its length in code points."""
    pages = read_table(spark, location, "pages").select("page_id", "url", "html")
    return (html_text.extract_main_text(pages).drop("html")
            .withColumn("n_chars", F.length("text").cast("long")))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth of them."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language.is_held_out(), F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics of every document, and whether the base rules and the learned rules keep it."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    statistics = written(quality_rules.text_statistics(docs).drop("text"), "statistics")
    labels = read_table(spark, location, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality_rules.learn_rules(statistics.where(~quality_rules.base_failed()).join(labels, "doc_id"))
    return quality_rules.apply_rules(statistics, rules)


def document_sample(spark: SparkSession, location: str) -> DataFrame:
    """Importance weight of every document, and a sample as large as the share of good labels."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    labels = read_table(spark, location, "labels").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0]
    weighted = resampling.importance_weights(docs, labels.where("quality = 1")).drop("text")
    return resampling.resample(weighted, 1.0 if share is None else float(share))


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """The licences that every document declares, with the place and closeness of each match."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return licences.find_licences(docs).drop("text").withColumn("n_licences", F.size("licences").cast("long"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    exact = F.filter("spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(_count, personal_data.KINDS),
                        F.sha2(_joined(exact), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each item in a document."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return benchmark_overlap.find_benchmark_passages(docs, read_table(spark, location, "benchmark"))


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, budget=TOKEN_LIMIT).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "chars_in_budget")


def document_encoding(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs).drop("text"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five text filters (A to E) remove from every source of documents, in each of their orders."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "source")
    labels = read_table(spark, location, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.text_failures(docs).join(labels, "doc_id", "left")
    filters = dict(zip("ABCDE", map(F.col, ["short", "repetitive", "capitals", "symbols", "copied"]), strict=True))
    return filter_audit.audit_filters(judged, F.col("source"), filters, F.col("good"), F.col("toxic"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to a new archive, read the archive back, and say what it holds of each page."""
    path = f"{checkpoint_root(spark)}/corpus/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, location, "pages").select("page_id", "url", "html"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
