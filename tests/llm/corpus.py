"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two  Words ",
    "  two words",
    "a\x00b \x00 a\x00b\x00 \x1c\x85",
    "ÉCOLE école e\u0301cole \u00a0 no\u00a0break \u2003 wide",
    "漢字だけの文章 🙂🙂 𝔘𝔫𝔦 \u2de0",
    "it's   spaced \n\n  out   <|endoftext|> </s> ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size row spans bytes start bucket count score toxic ids shard length measures vector section step rank"


def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def sample_texts(count: int) -> list[str]:
    return pq.read_table(f"{sample_dir()}/documents.parquet")["text"].to_pylist()[
        :count
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS.split()})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to catch name collisions in operators."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, text string").coalesce(
            3
        )
    )


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
