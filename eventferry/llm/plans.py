"""Predefined pipelines over a dataset directory containing documents, labels and pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    sha2,
    size,
    try_element_at,
    zeroifnull,
)

from eventferry.llm import personal_data, secret_scan, spans, web_archives
from eventferry.llm.byte_bpe import encode_texts
from eventferry.llm.exact_dedup import mark_copies
from eventferry.llm.jaccard_join import JaccardJoin
from eventferry.llm.language_model import score_texts
from eventferry.llm.markov import RandomnessModel, generate_labelled_samples
from eventferry.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from eventferry.llm.quality import fit_line_model, evaluate_quality
from eventferry.llm.secret_scan import SecretScanner
from eventferry.llm.token_ids import vocabulary_file
from eventferry.llm.toxicity import ToxicityModel
from eventferry.sources import folders
from eventferry.sources.dataset import Dataset

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _with_held_out(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding labels for the held-out third of the documents."""
    return ToxicityModel.fit(docs, labels.filter(_fold_id(3) != 1))


def train_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner using identifiers from ``docs`` as the non-random examples."""
    return SecretScanner(RandomnessModel.fit(generate_labelled_samples(docs)))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs, vocabulary_file(PACKING_TOKENIZER), end_id=PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: seeds by kind, their digest, and all seed and discovered spans."""
    detections = personal_data.find_personal_data(
        Dataset(spark, data_dir).table("documents")
    )
    ordered = detections.withColumn(
        "spans", spans.sort_by_kind(detections.spans, personal_data.KINDS)
    )
    return ordered.select(
        "doc_id", *spans.span_summary_columns(ordered.spans, personal_data.KINDS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated toxicity per document, holding out a third of the labels for evaluation."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    scored = train_toxicity_model(docs, dataset.table("labels")).score(docs)
    return _with_held_out(scored, _fold_id(3) == 1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under language models trained on 90% of the documents."""
    held_out = _fold_id(10) == 0
    scored = score_texts(
        Dataset(spark, data_dir).table("documents"), training=~held_out
    )
    return _with_held_out(scored, held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return an index of the archived records."""
    archive_dir = folders.scratch(spark, "archives")
    web_archives.write_pages(Dataset(spark, data_dir).table("pages"), archive_dir)
    return web_archives.index_pages(spark, archive_dir)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: matches by rule, their digest, and all rule and random spans."""
    docs = Dataset(spark, data_dir).table("documents")
    detections = train_secret_scanner(docs).find(docs)
    ordered = detections.withColumn(
        "spans", spans.sort_by_position(detections.spans, secret_scan.KINDS)
    )
    return ordered.select(
        "doc_id", *spans.span_summary_columns(ordered.spans, list(secret_scan.RULES))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return mark_copies(Dataset(spark, data_dir).table("documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, content share and quality filter result."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    evaluated = evaluate_quality(docs, fit_line_model(docs, dataset.table("labels")))
    line_count = size("boilerplate_lines").cast("bigint")
    return evaluated.withColumn("n_boilerplate_lines", line_count).drop(
        "boilerplate_lines"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into training sequences."""
    return packing_layout(Dataset(spark, data_dir).table("documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with word trigram Jaccard similarity >= 0.9."""
    join = JaccardJoin(shingle_words=3, similarity=0.9)
    return join.components(Dataset(spark, data_dir).table("documents"))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, plus its final end offset."""
    docs = Dataset(spark, data_dir).table("documents")
    return encode_texts(docs, vocabulary_file(BYTE_RANKS), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1)))
        .cast("bigint")
        .alias("covered_chars"),
    )


PLANS = (
    personal_data_spans,
    toxicity_scores,
    language_model_scores,
    archived_pages,
    secret_spans,
    exact_copies,
    quality_verdicts,
    packed_pieces,
    similar_documents,
    byte_token_digests,
)
