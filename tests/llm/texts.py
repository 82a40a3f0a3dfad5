"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "a",
    "ends with spaces  ",
    "it's they'll I'd've 'quoted' DON'T",
    "one.\n\nTwo,three... four ,five\r\nsix \n seven",
    "1234 5.67 8,9 x2.y",
    "naïve café ΟΔΟΣ İstanbul straße J̌ é",
    "日本語のテキスト。　次の文   nbsp  em \u0085 \x1c\x1f end",
    "🙂👩‍👩‍👧 \x00 ﻿�",
    "<|endoftext|> and <|im_start|>",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words interspersed with English stopwords."""
    rng = random.Random(seed)
    stopwords = "the a is was of and to in for with".split()
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices("abcdeghilmnoprstué", k=rng.randint(4, 8)))
        )
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named placeholder columns, a null column and a map column whose name requires quoting."""
    extra_columns = {name: F.lit("extra") for name in column_names} | {
        "nothing": F.lit(None).cast("string")
    }
    return df.withColumns({**extra_columns, "a.b c": F.create_map(F.lit(1), F.lit(2))})


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts, sorted by ``sort_columns`` (default ``doc_id``) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ("doc_id",)])
        .to_pylist()
    )


def compute_component_labels(nodes: Iterable[Hashable], edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def count_python_operators(df: DataFrame) -> int:
    """Count the physical plan operators that run in a Python worker."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return len(re.findall(r"EvalPython|InPandas|InArrow", plan))
