"""Predefined queries that run the training-data operators on a directory of Parquet tables.

=================  =====================================================
``documents``      ``doc_id``, ``text``, ``lang``, ``source``
``labels``         ``doc_id``, ``quality`` and ``toxic`` (0 or 1)
``benchmark``      ``item_id``, ``text``
``conversations``  ``conv_id``, ``turn``, ``role``, ``text``
``embeddings``     ``vec_id``, ``embedding``
``pages``          ``page_id``, ``url``, ``html``
=================  =====================================================

Each query takes a Spark session and the data directory. The classifiers exclude one fold of the documents from training
and flag it as ``held_out``, so that their accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from roadrisk.llm.decontamination import flag_contaminated
from roadrisk.llm.language import fit_language_model, identify_languages
from roadrisk.llm.mixing import SourceMixer, assign_cyclic_weights
from roadrisk.llm.near_duplicates import MinHashBanding, near_duplicate_groups
from roadrisk.llm.quality import fit_quality_rules, score_quality
from roadrisk.llm.sharding import assign_shards, rendezvous_shard
from roadrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from roadrisk.llm.vector_search import PartitionIndex
from roadrisk.llm.warc import read_archives, resolve_revisits, write_archives
from roadrisk.session import new_run_path
from roadrisk.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
NEIGHBOURS = 10
RECALL = 0.98
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, table))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours, excluding self-matches, for each vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PartitionIndex(embeddings)
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return index.search(queries, NEIGHBOURS, index.probes_for(RECALL, NEIGHBOURS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return SourceMixer(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).decisions()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on 80% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_quality(docs, fit_quality_rules(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted(QUALITY_THRESHOLD)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, its size and checksum, and its shard if one is added.

    The size includes a trailing separator. Null text is treated as empty, so its checksum is 0.
    """
    utf8 = coalesce("text", lit("")).cast("binary")
    size = length(utf8).cast("bigint") + 1
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = docs.select(
        "doc_id",
        size.alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, SHARDS, tie_break=["size", "text_crc32"])
    return sharded.withColumn("grown_shard", rendezvous_shard("doc_id", SHARDS + 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and count its toxic passages, training on 80% of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    n_passages = F.size("passages").alias("n_passages")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted(TOXICITY_THRESHOLD),
        n_passages,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the session's shared directory, then read back and list the records."""
    archive_dir = new_run_path(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    size = length("payload").cast("bigint").alias("payload_bytes")
    records = read_archives(spark, archive_dir).select(
        "page_id", size, "payload_digest", "record_type"
    )
    return resolve_revisits(records, inherit=["payload_bytes"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, training on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of the five-word shingles of any benchmark item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard similarity threshold of 0.85 and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHashBanding(percent=85)
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _predicted(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
