"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import create_df

Row = tuple[int | None, str | None, str | None]

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "wh", "ly"],
    "bb": ["sch", "ü", "keit", "ung", "pf", "ge", "ß"],
    "cc": ["на", "ко", "ли", "ще", "во", "ды", "ж"],
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "serial",
    "place",
    "label",
    "digest",
    "text_sha256",
    "keep_id",
    "group_size",
    "fingerprint",
    "score",
    "lang_pred",
    "spans",
    "masked",
    "ids",
    "n_tokens",
    "term",
    "count",
    "rare",
    "shard",
    "slot",
    "position",
    "arc",
    "start",
    "length",
    "item_id",
    "draw",
    "_word",
    "_key_hash",
    "with.dot",
)


def random_sentence(
    rng: random.Random, lang: str = "aa", words: int | None = None
) -> str:
    syllable_counts = rng.choices(range(1, 5), k=words or rng.randint(3, 12))
    generated_words = (
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )
    return " ".join(generated_words).capitalize() + "."


def random_text(rng: random.Random, num_sentences: int, lang: str = "aa") -> str:
    return "".join(
        random_sentence(rng, lang) + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


def _edge_case_tables() -> tuple[list[Row], list[tuple[int | None, str | None]]]:
    rng = random.Random(0)
    rows = [
        (100 + n, random_text(rng, rng.randint(2, 12), lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    article = random_text(rng, 150)
    passage = random_text(rng, 9)
    question = random_sentence(rng, words=25)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, " "),
        (5, "12345 !!! ???"),
        (6, "Lone"),
        (7, "two WORDS"),
        (8, article),
        (9, article.replace(" ", " \t ")),
        (-10, article.upper()),
        (11, article + " Ly on."),
        (12, article),
        (None, article),
        (None, None),
        (None, random_sentence(rng)),
        (None, random_sentence(rng)),
        (13, passage),
        (13, passage),
        (13, random_sentence(rng)),
        (14, f"{random_text(rng, 3)} {passage}\n{random_sentence(rng)}"),
        (
            15,
            f"{random_sentence(rng)} {question.upper().replace(' ', ', ')} {random_sentence(rng)}",
        ),
        (15, random_sentence(rng)),
        (16, " ".join(question.split()[3:12])),
        (17, " ".join(question.split()[3:14]) + " and a Tiny-item too"),
        (18, "ho " * 400),
        (19, "x" * 30_000),
        (20, random_text(rng, 4000)),
        (
            21,
            "ΟΔΟΣ İstanbul é ǅ ẞ   ２３½ 你好，世界。 👩‍👩‍👧 it's I'LL\x00\x1c<|endoftext|>x <|ENDOFTEXT|>",
        ),
        (
            22,
            "Mail é👩 jo.81@mail.example_x@b.example, host 192.0.2.1 or 192.0.2.256, card 4111 1111 1111 1111.",
        ),
        (2**62, "Call +1 (202) 555-0143 or +44 20 79, not 4111111111111112."),
    ]
    items = [
        (9, question),
        (10, question),
        (10, question),
        (2, "tiny item"),
        (3, "ho " * 12),
        (4, None),
        (5, " ,. "),
    ]
    return [
        *rows,
        *((doc_id, text, None) for doc_id, text in edge_cases),
        (23, None, "aa"),
    ], [*items, (None, "two words")]


ODD_ROWS, ODD_ITEMS = _edge_case_tables()


def write_corpus(
    corpus_dir: Path, rows: Sequence[Row], items: Sequence[tuple] = ()
) -> str:
    """Write the documents table (three files, including all conflicting columns) and the benchmark table."""
    base_fields = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    schema = pa.schema(base_fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    (corpus_dir / "documents.parquet").mkdir()
    for part in range(3):
        records = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in rows[part::3]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            corpus_dir / "documents.parquet" / f"{part}.parquet",
        )
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(benchmark, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def count_rows(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def count_corpus_rows(rows: Iterable[Row]) -> Counter:
    """Count the occurrences of each distinct row, including the columns that ``write_corpus`` adds."""
    return Counter((*row, *CONFLICTING_COLUMNS) for row in rows)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % num_folds == 2


def by_id(row: tuple) -> tuple:
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0] or 0


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"
