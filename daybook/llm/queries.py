"""Queries that run each operator with production settings on a full corpus table."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    length,
    lit,
    lower,
    lpad,
    size,
)

from daybook.frames import create_local_dataframe
from daybook.llm.batches import from_lists, lengths_to_offsets
from daybook.llm.licenses import distinct_labels, scan_licenses
from daybook.llm.mixing import MixConfig, count_copies
from daybook.llm.ngram_model import score_ngrams, train_ngram_model
from daybook.llm.packing import Vocabulary, pack_documents
from daybook.llm.pivot_index import build_index, quantize
from daybook.llm.pivot_search import search
from daybook.llm.quality import assess_quality
from daybook.llm.simhash import group_near_duplicates
from daybook.llm.style_tree import extract_main_text
from daybook.llm.text import in_fold
from daybook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from daybook.llm.url_filter import compile_rules, classify_urls
from daybook.llm.word_counts import score_unigrams

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, word_by_word=True)
SEQUENCE_LENGTH = 2048
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# The folds held out from training for the two models.
TOXICITY_FOLD = 0
LANGUAGE_MODEL_FOLD = 1


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, line removal metrics and ``kept`` flag."""
    assessed = assess_quality(read_table(spark, sf_dir, "documents"))
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    copy_counts = count_copies(read_table(spark, sf_dir, "documents"), MIX_CONFIG)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five matches by inner product for every 50th embedding, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    return with_checksums(pack_documents(docs, VOCABULARY, SEQUENCE_LENGTH)).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the CRC-32 of a chunk's token ids as little-endian 32-bit integers."""
    checksum = arrow_udf(_crc32, "long")("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "position",
        "ids",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", in_fold(TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents outside the held-out fold.

    Labels of 1 mark confirmed positives. Labels of 0 are only used to estimate the class prior.
    """
    docs, labels = (
        read_table(spark, sf_dir, name).filter(~in_fold(TOXICITY_FOLD))
        for name in ("documents", "labels")
    )
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max((col("toxic") == 1).cast("int")).alias("toxic"))
    prior = doc_labels.agg(avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs, doc_labels.filter("toxic = 1"), prior)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
        "n_labelled_blocks",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = compile_rules(
        create_local_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    classified = classify_urls(read_table(spark, sf_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document log10 probabilities from the exact unigram and Bloom filter bigram models."""
    docs = read_table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", in_fold(LANGUAGE_MODEL_FOLD).alias("held_out"), "text")
    model = train_ngram_model(docs.filter(~col("held_out")))
    scored = score_unigrams(score_ngrams(docs, model), model.words)
    train_tokens = lit(model.words.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of plain phrase matches."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    phrase_matches = F.filter("matches", lambda match: match["kind"] == "phrase")
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        array_join(distinct_labels(phrase_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _crc32(id_lists: pa.Array) -> pa.Array:
    ids, lengths = from_lists(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths))
        ],
        pa.int64(),
    )
