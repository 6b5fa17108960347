"""Synthetic test data: pseudo-word prose, low-quality text and edge-case strings."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th the ing er wh ly ed sh ea ou of and".split(),
    "de": "sch ung keit pf ü ä ver ein ge tz lich ß".split(),
    "fr": "eau é è oi que ment ier ç aux elle ai ê".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row words lines windows word ids label kept score rule sketch bucket low high component_id "
    "text_hash spans cleaned removed host weights language posterior start end choice place "
    "n_words layout position original payload record_id block shard rank"
).split()

# Synthetic tokenizer edge cases: unusual whitespace, special tokens, combining marks, rare scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces,   three\tand a tab \r\n\r\n end  ",
    "It's we'll they'd I'M 'tis o'clock.'s a,'t",
    "<|endoftext|> a<|endoftext|>b  <|startoftext|>\n<|ENDOFTEXT|> <s> </s><unk> <0x41>",
    "nb  sp    x　 y \n z\u0085 w  ​ v\x1c \x00 \x7f u",
    "é ́ a.̸ ΣΑΣ. İstanbul ǅ ﬁn ẞ",
    "中文没有空格，日本語も。ภาษาไทย 한국어 🙂👩‍👩‍👧 \U0001e4d0\U0010fffd",
    "1234567 3.14, ½ ² a1b2 ... ,,, a.b,c",
    "▁marked ▁▁twice▁ x",
    " " * 300 + "a" * 700 + "ab" * 300 + "=" * 500,
]


def prose(seed: int, words: int, language: str = "en") -> str:
    """Generate deterministic pseudo-word sentences and lines that are unique to the seed."""
    rng = random.Random(f"{seed} {language}")
    sampled_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 7, 10, 3], k=words)
    return "".join(
        word + separator for word, separator in zip(sampled_words, separators)
    ).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text using symbols, uppercase or repetition, depending on the seed."""
    clean_words = prose(seed, words).split()
    corrupted_variants = [
        [f"{word}$$$" for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        [word for word in clean_words[: words // 20 + 1] for _ in range(20)],
    ]
    return " ".join(corrupted_variants[seed % 3])


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_labelled_corpus(
    spark: SparkSession, ids: range
) -> tuple[DataFrame, DataFrame]:
    """Return document and label DataFrames in which every fourth document is low quality."""
    rows = [(i, (junk if i % 4 == 0 else prose)(i, 60 + i % 150)) for i in ids]
    docs_df = documents(spark, rows)
    return docs_df, docs_df.select(
        "doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )
