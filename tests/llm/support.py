"""Test helpers for building small synthetic corpora and checking results."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row_id",
    "row_digest",
    "doc",
    "score",
    "kind",
    "spans",
    "findings",
    "node",
    "length",
    "words",
)


def random_text(seed: int, num_words: int, alphabet: str = "aeioubdklmnrstñé") -> str:
    """Generate random words whose longer n-grams are very unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *indices: int, mark: str = "changed") -> str:
    """Replace each word of ``text`` at the given indices with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in indices else word for i, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and blank texts, null and duplicate IDs, a duplicate row, and two very long texts."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n "),
        (None, random_text(9003, 60)),
        (None, random_text(9004, 60)),
        (None, None),
        (9005, random_text(9005, 60)),
        (9005, random_text(9005, 60)),
        (9006, random_text(9006, 60)),
        (9006, random_text(9007, 70)),
        (9008, "😀 日本語 x\x00y \ufeff?!"),
        (9009, random_text(9009, 60_000)),
        (-(2**63), "z" * 5000),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns that test for name collisions."""
    docs = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def rows_match(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> bool:
    """Assert that both inputs have the same rows and duplicate counts in any order, then return True."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        actual == expected
    ), f"unexpected {str(actual - expected):.600}, missing {str(expected - actual):.600}"
    return True


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
