"""Queries that run the corpus operators with production settings on a folder's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import bpe
from viewlake.llm.decontamination import measure_contamination
from viewlake.llm.documents import read_benchmark, read_documents, sanitized_text
from viewlake.llm.exact_dedup import mark_duplicates
from viewlake.llm.language_id import fit_language_model, identify_languages
from viewlake.llm.pii import bootstrap_tagger, find_personal_data
from viewlake.llm.pii_patterns import PATTERN_KINDS
from viewlake.llm.sentence_spans import remove_repeated_spans
from viewlake.llm.sharding import assign_shards
from viewlake.llm.simhash import find_near_duplicates
from viewlake.llm.suffix_tree import fit_suffix_tree, score_texts
from viewlake.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048
SHARDS = 8


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 6/7 of the documents and return each document's log10 probability, with and without context."""
    docs = read_documents(spark, folder)
    is_held_out = _is_held_out(7)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = count_tokens(read_documents(spark, folder), bpe.BytePairCodec.load())
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint, with the minimum id and size of its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus the removed span and byte counts."""
    return remove_repeated_spans(read_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size, the group's retained document and the text digest."""
    return mark_duplicates(read_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, folder), bpe.BytePairCodec.load()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern-matched spans."""
    docs = read_documents(spark, folder)
    pii_df = find_personal_data(docs, bootstrap_tagger(docs))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *(
            _count_spans_of_kind(F.col("base"), kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with the ``benchmark`` table: matched words, items and the longest match."""
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return measure_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_start",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 3/4 of the documents and return each document's predicted language and its probability."""
    docs = read_documents(spark, folder)
    is_held_out = _is_held_out(4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size in bytes (including a newline) and text checksum.

    Shards are balanced by ``rows``. Assignment depends on shard load, so the id alone does not
    determine a document's shard after one is added, and ``grown_shard`` is null.
    """
    manifest = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(sanitized_text()).cast("long") + 1).alias("size"),
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, SHARDS).select(
        *manifest.columns, balance_by, "shard", "slot", grown_shard, "home_shard"
    )
