"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caseflow.sources.folders import create_temp_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ble sh wh".split(),
    "de": "en er ch ein sch ung keit lich pf tz ge ver ä ö ü".split(),
    "es": "ción os as ñ ll rr ado ez que mente ga ja ie í ó".split(),
    "ru": "ст но то на ен ов ни ра во ко щ ж ы я ю".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "\t\x0b\x0c\r",
    "\x00",
    "😀 ünïcödé nbsp İ ſ K",
    "1234 ...",
]


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    """Generate deterministic text from synthetic words, with up to three sentences per line."""
    rng, parts = random.Random(f"{seed} {lang}"), []
    for pos in range(1, words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        parts.append(
            word
            + (
                "."
                if pos == words
                else ".\n" if pos % 24 == 0 else ". " if pos % 8 == 0 else " "
            )
        )
    return "".join(parts)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_extra_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col]))


def write_temp_tables(spark: SparkSession, **tables: DataFrame) -> str:
    folder = create_temp_folder(spark)
    for name, df in tables.items():
        df.write.parquet((folder / f"{name}.parquet").path)
    return folder.path


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
