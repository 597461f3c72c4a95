"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last only filter rows, preserving their values and schema. Every stage accepts
an empty DataFrame, and none depends on columns other than ``doc_id``, ``text`` and ``lang``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm import bpe
from viewlake.llm.decontamination import drop_contaminated
from viewlake.llm.documents import read_benchmark, read_documents
from viewlake.llm.exact_dedup import drop_duplicates
from viewlake.llm.language_id import fit_language_model, keep_languages
from viewlake.llm.simhash import drop_near_duplicates
from viewlake.session import build_session
from viewlake.sources.scratch import materialize, create_scratch_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop documents unlikely to be in a known language.

    Rows whose text is null or contains no letters are dropped. A null ``lang`` or ``doc_id`` does not
    exclude a row, and duplicate rows are either all kept or all dropped.
    """
    return keep_languages(docs, fit_language_model(docs), min_score=0.5)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping one row with the lowest ID (nulls last)."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the lowest ID (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Uncontaminated rows are kept even if they share an ID with a dropped row. Texts with no words are also kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document without truncation and return (doc_id, ids, n_tokens, decoded_sha256).

    Null or empty text yields no token IDs. Consumers can use the hash of the decoded IDs to verify their vocabulary.
    """
    encoded_df = bpe.round_trip(docs, bpe.BytePairCodec.load())
    n_tokens = F.size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "ids",
        n_tokens.alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return token IDs for the remaining documents.

    Each stage's result is materialized as Parquet and read back by the next stage. Results are written under
    ``output`` if provided, and otherwise to a shared scratch directory that exists for the application's lifetime.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output or create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, output_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
