"""Small corpora for testing the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.llm.inputs import SCHEMAS
from doortime.sources.tables import dataframe_from_rows

# Per language: its stop words, and the syllables used to generate other words.
LANGUAGES = {
    "en": ("the of and to in is that", "th ing er wh ly ea ou sh tion ble"),
    "de": ("der die das und ist von", "sch ung keit ä ü pf ver ge tz ein"),
    "fr": ("le la les de des et une", "eau é è oi eux ç aux ment elle ier"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One two  THREE",
    " leading and trailing ",
    "café café ÉCOLE İstanbul ΟΔΟΣ straße",
    "no break　wide\u0085next line \x1c\x00 control",
    "日本語の文章 \U0001f6f5\U0001f6f5 \U00020000",
    "a ▁ mark▁▁ and <s> </s> <unk> <0x41>",
    "it's<|endoftext|>they'll <|startoftext|><|ENDOFTEXT|> 12345 ...!? 'S",
    "a" * 301 + " " * 40 + "ab" * 90,
    "same line\nsame line\r\nsame line\n\n \n \nsame line\n# $5 & <b> | 100% *",
]

# Column names that the operators use internally, case variants of them, and names that need quoting.
CONFLICTING_COLUMNS = (
    "carried row_key serial SIZE n key part slot shard fingerprint root votes kept Quality n_words language scores "
    "host declared accepted n_tokens piece_ids decoded matches category position _salt _words _window a.b a`b"
).split()


def prose(seed: int, n_words: int = 80, language: str = "en") -> str:
    rng, (stop_words, syllables) = random.Random(f"{language} {seed}"), map(
        str.split, LANGUAGES[language]
    )
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 16]).capitalize() + "."
        for start in range(0, n_words, 16)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) rows, padding short rows with nulls."""
    return dataframe_from_rows(
        spark, ((*row, *[None] * (5 - len(row))) for row in rows), SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` set to 'mine', plus a map column, which cannot be hashed or sorted."""
    extra_columns = [
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, F.expr("map('k', 1) AS tags"))
