"""The corpus jobs bound to a folder of tables: each takes (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    bytepair, classifier, digests, divergence, html_text, language_model, packing, repeated_passages, repetition,
    simhash, token_alignment, token_counts, urls,
)
from reviewlens.llm.labelled_pages import labelled_pages
from reviewlens.llm.storage import free_name, read_table, written


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: the number of tokens and the
    SHA-256 of the packed ids and of the decoded bytes."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    # Marked as not deterministic so that Spark encodes once for all columns below.
    encode = bytepair.encoder(spark, ranks).asNondeterministic()
    decode = bytepair.decoder(spark, ranks)
    ids = read_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select(
        "doc_id",
        bytepair.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


# Near duplicates: shingles of four words, fingerprints at most four bits apart.
SHINGLE_WORDS, BIT_DISTANCE = 4, 4


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near
    duplicates."""
    docs = read_table(spark, data_dir, "documents")
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, BIT_DISTANCE)
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )


# Sequences of 1024 tokens, each document closed by token 2.
SEQUENCE_TOKENS, END_ID = 1024, 2


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The token pieces of ``docs`` with their places in packed sequences, and a checksum of
    each piece's packed ids."""
    encode = bytepair.encoder(spark, _vocabulary("byte_bpe_50k.tiktoken"))
    pieces = packing.cut_documents(docs, encode, END_ID, SEQUENCE_TOKENS)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(summed, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences as the packing finds."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))


# Which parts of the crawl may be used: (host, path, verdict).
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def text_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document.

    The measures are written once: the language references need those of all documents before
    any can be judged."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    texts = written(divergence.measured(docs).drop("text"), "text-measures")
    return divergence.judged(texts, divergence.references(texts)).drop("lang", "chars", "commons", "foreign")


# Texts that score at least this much count as good.
GOOD_SCORE = 0.3


def held_out(parts: int, part: int) -> Column:
    """Documents kept from all learning: CRC-32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Chance that a text of ``docs`` is labelled good, learned from the labelled documents of
    the folder that are not held out."""
    learning = ~held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").where(learning)
    model = classifier.fit(read_table(spark, data_dir, "documents").where(learning), labels, "quality")
    return classifier.scorer(docs, model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it counts as good."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score(spark, docs, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def similarity_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity digest of every document and of its text after an edit, and how like the
    edited text and the next document it is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    compared = digests.compare_with_edits(docs, digests.rarity_ranks(docs))
    return compared.select(
        "doc_id", "n_chars", F.sha2("text_after_edit", 256).alias("edited_sha256"),
        F.col("digest").alias("fingerprint"), F.col("edited_digest").alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document by word counts and by the language model, both
    learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, docs.where(~held_out(7, 2)))
    return scores.withColumn("held_out", held_out(7, 2))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    extract = html_text.extractor(spark, html_text.train(labelled_pages())).asNondeterministic()
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has under the unigram model of the 32k vocabulary."""
    count = token_counts.counter(spark, _vocabulary("piece_bpe_32k.model"))
    return read_table(spark, data_dir, "documents").select("doc_id", count("text").alias("n_tokens"))


def pass_quality_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with their columns as they are."""
    prefix = free_name(docs, "measure") + "_"
    texts = written(divergence.measured(docs, prefix=prefix), "measured-texts")
    known = divergence.references(texts, prefix=prefix)
    return divergence.judged(texts, known, prefix=prefix).where(f"{prefix}kept").select(*docs.columns)


# A repetition counts from this many words on; a passage of so many words is one that repeats.
LEAST_RUN_WORDS, PASSAGE_WORDS = 12, 13


def repeated_runs(docs: DataFrame) -> DataFrame:
    """How often each text of ``docs`` repeats a passage over and over, its longest repetition,
    and digests of all of them and of the text without what they repeat."""
    found = docs.select("doc_id", repetition.run_finder(LEAST_RUN_WORDS).asNondeterministic()("text").alias("found"))
    line = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    ranked = F.transform("found.runs", lambda r: F.struct(r.length, -r.start, -r.period))
    longest = F.array_max(ranked)
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    return found.select(
        "doc_id",
        F.size("found.runs").cast("bigint").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has: how many words it had, how
    many went, and a digest of the rest."""
    rest = repeated_passages.remove_repeated(read_table(spark, data_dir, "documents"), PASSAGE_WORDS)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the 32k vocabulary match in every document."""
    found = token_alignment.align_corpus(
        read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), _vocabulary("piece_bpe_32k.model"),
        groups_as=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
