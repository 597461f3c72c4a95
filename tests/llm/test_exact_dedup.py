"""Tests for exact deduplication, covering both the broadcast and shuffle paths."""

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, by_id, count_rows, count_corpus_rows
from tests.made_up import collect_sorted_rows
from tests.settings import configured, get_physical_plan
from viewlake.llm import queries
from viewlake.llm.documents import read_documents
from viewlake.llm.exact_dedup import drop_duplicates, mark_duplicates
from viewlake.llm.heavy_hitters import find_heavy_hitters
from viewlake.sql_definitions import get_definition_sql

# With this part count, only the largest groups in the edge-case corpus are heavy hitters; by default all are.
SMALL_PART_COUNT = 25


def test_duplicate_report_matches_sql_regardless_of_heavy_hitter_threshold(
    spark, odd_corpus
):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{odd_corpus}/documents.parquet/*.parquet"
        ).create_view("documents")
        expected = connection.sql(
            get_definition_sql("exact_duplicates")
        ).to_arrow_table()
    docs = read_documents(spark, odd_corpus)
    for report_df in (
        queries.exact_duplicates(spark, odd_corpus),
        mark_duplicates(docs, SMALL_PART_COUNT),
    ):
        assert_same_rows(report_df, expected)
        assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(report_df))


@pytest.mark.parametrize("parts", [SMALL_PART_COUNT, 1024])
def test_keeps_one_complete_row_per_normalized_text(spark, odd_corpus, parts):
    first_row_by_text = {}
    for row in sorted(ODD_ROWS, key=by_id):
        first_row_by_text.setdefault(
            re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or ""), row
        )
    assert count_rows(
        drop_duplicates(read_documents(spark, odd_corpus), parts)
    ) == count_corpus_rows(first_row_by_text.values())


def test_misra_gries_finds_all_heavy_hitters_in_high_cardinality_input(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col > 17_900, -2)
        .when(id_col < 1_800, -3)
        .otherwise(id_col)
    )
    df = spark.range(20_000, numPartitions=5).select(value.alias("value"))
    counts = Counter(value for (value,) in df.collect())
    assert counts[-3] < 20_000 / 16 < counts[-2]
    # With partition coalescing disabled, some of the tasks that merge summaries get empty partitions.
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(find_heavy_hitters(df, "value", parts=16)) == [
            (-2, counts[-2]),
            (-1, counts[-1]),
        ]
