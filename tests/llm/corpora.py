"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import os
import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revwatch.specs import load_sql
from tests.compare import create_df

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "an ber co dé el fü gor hi ing ja ko lu mé no pra qui ro st ti ul".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "It's WE'LL 12345 x²½ ... (a)!?",
    "non breaking em\x1cunit\x85next \x00 nul",
    "é ́ é İstanbul ΟΔΟΣ ǅ ﬁ 漢字かな 👩‍👩‍👧 \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "a" * 20_000 + "ab" * 3000,
)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, null, negative and duplicate ids, and duplicate rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, prose(200, 70_000)),
        (None, prose(201, 60)),
        (None, None),
        (-(2**63), prose(202, 60)),
        (203, prose(203, 60)),
        (203, prose(204, 60)),
        *[(205, prose(205, 60))] * 2,
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create documents in several partitions, with extra string columns to test name collisions."""
    docs = create_df(spark, rows, DOCS_SCHEMA).repartition(3)
    return docs.withColumns({name: F.lit("mine") for name in extra_columns})


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    rows: list[tuple], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def run_named_query(name: str, data_dir: str, table: str) -> list[tuple]:
    """Run one of the library's reference SQL queries on a single table and return sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(load_sql(name)).fetchall())
