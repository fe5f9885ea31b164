"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """row_id text_hash score lang_pred fingerprint shard slot count ids decoded n_tokens hash position coverage
contaminated kept removed edges anchor copies x y fold predicted node root path size digest class_id n_links held_out
host cohort n gram rate clique members similarity""".split()


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(1, rng.getrandbits(32))
    return " ".join(words)


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, duplicates, and null, repeated or negative IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "12 345 !?"),
        (5, "x"),
        (6, random_text(long_words, 1)),
        (7, random_text(60, 2)),
        (7, random_text(60, 2)),
        (8, random_text(60, 3)),
        (8, random_text(60, 4)),
        (None, random_text(60, 5)),
        (None, random_text(60, 6)),
        (None, None),
        (-9, "Ünï\u0000code 😀 ΟΔΟΣ 中文 é\r\n" + random_text(50, 7)),
        (10, "a" * 3000),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence,
    id_column: str = "doc_id",
    **extra_columns: Sequence,
) -> DataFrame:
    """Build a DataFrame from ``(id, text)`` pairs, or from plain texts with IDs assigned from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids, texts = zip(*pairs) if pairs else ((), ())
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def to_sorted_tuples(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
