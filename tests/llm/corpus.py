"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirefunnel.llm.documents import WORD_PATTERN

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "identity row text_hash copies deliveries _key_hash kept size key node group kind recipe chunks vector spans "
    "token_ids tokens slot col count"
).split()

_SYLLABLES = "an be chi do en fa gul ho in jo ka lem mo nu or pa qui ro sta te ul ve wor xi yo zan".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate ``length`` random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    text = ""
    starts_sentence = True
    for _ in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        text += (word.title() if starts_sentence else word) + separator
        starts_sentence = "." in separator
    return text.strip()


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = split_words(text)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], lang: str = "en", source: str = "web", start: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, start)]


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\r\n\x0b\x0c", "en", None),
    (None, prose(9004), "en", "web"),
    (None, None, None, None),
    (9005, prose(9005), None, None),
    *[(9006, prose(9006), "en", "web")] * 3,
    (9007, prose(9007), "en", "web"),
    (9007, prose(9008), "en", "web"),
    (9009, prose(9009, 60_000), "en", "web"),
    (9010, "x" * 300_000, "en", "web"),
    (9011, "ÉCOLE naïve 漢字かな 🙂\x00 İß end \x1c\x85", "fr", "web"),
    (-(2**63), "one", "en", "web"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
    return docs.repartition(partitions, "doc_id")


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns).collect())
