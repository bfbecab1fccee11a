"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb

from daybook.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vö".split()


def generate_text(seed, num_words=80):
    """Generate sentences of random synthetic words, five sentences per line."""
    rng = random.Random(seed)
    separators = ("\n" if n % 50 == 0 else " " for n in range(1, num_words + 1))
    return (
        "".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            + "." * (n % 10 == 0)
            + separator
            for n, separator in enumerate(separators, start=1)
        ).rstrip(". \n")
        + "."
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


# Nulls in every column, empty and very long texts, unusual characters, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c", "en", "", 6),
    (4, "One", None, "b", 3),
    (5, "Two Words", "en", None, None),
    (
        6,
        "İ ÄÖ\u00a0ß 😀 e\u0301 \x00 \x1f <|endoftext|> it's\u2028x\x85y",
        "de",
        "é",
        1,
    ),
    (7, generate_text(7, 30_000), "en", "a", 1),
    (8, "x" * 20_000, "en", "b", 1),
    (9, generate_text(9), "en", "a", 1),
    (9, generate_text(9), "en", "a", 1),
    (9, generate_text(90), "en", "b", 1),
    (10, generate_text(9), "en", "b", 1),
    (None, generate_text(11), "en", None, 1),
    (None, None, None, None, None),
    (-(2**63), generate_text(12), "en", "a", 1),
]


def create_documents_df(spark, rows):
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


def create_documents_df_from_texts(spark, texts):
    return create_documents_df(
        spark, [(n, text, "en", "a", 0) for n, text in enumerate(texts)]
    )


def with_conflicting_columns(df, *output_cols):
    """Add columns that collide with output and internal column names, plus one with a dotted name."""
    internal_cols = "row fields name key keys salt _salt col pos evidence common rare template figures"
    names = {*internal_cols.split(), *(name.upper() for name in output_cols)}
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in names), "map(1, 2) AS `a.b`"
    )


def connect_duckdb_with_table(folder, table):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
    )
    return connection


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
