"""Small synthetic corpora and shared helpers for the tests."""

import random
import re
import string

import pyarrow.parquet as pq

from grainline.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "\x00 \x00\x00",
    "ÀÉ ß İ 漢字 🙂",
    "a b c\x1fd\x85e",
    "\n\nend\n",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_docs_df(spark, enumerate(texts), num_partitions)


def create_docs_df(spark, rows, num_partitions=3):
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text):
    return (text or "").translate(ASCII_LOWER)


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df):
    return not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
