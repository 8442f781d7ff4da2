"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "content",
    "node",
    "size",
    "lines",
    "score",
    "kept",
    "words",
    "a.b",
)


def make_random_text(seed: int, num_words: int, alphabet: str = "aeioulmnrsté") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return nulls, blanks, duplicate rows and ids, non-Latin scripts, and one very long text."""
    return [
        (None, make_random_text(7001, 60)),
        (None, None),
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\n\x0b"),
        (-2, "One"),
        (-1, "oNE"),
        (9001, "İstanbul ΟΔΟΣ é   漢字 😀  ǅ \x00\x1c it's 12,5.\r\n\n  end "),
        (9002, duplicate_text := make_random_text(7002, 70)),
        (9002, duplicate_text),
        (9003, make_random_text(7003, 50)),
        (9003, make_random_text(7004, 50)),
        (9004, "a" * 3000),
        (2**62, "\n".join(make_random_text(seed, 400) for seed in range(7005, 7065))),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", *extra_columns)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids first."""
    return -float("inf") if doc_id is None else doc_id


def brute_force_representatives(
    items: Iterable, get_shingles: Callable[..., set], threshold: Fraction
) -> dict:
    """Map each item to the first in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets = {item: get_shingles(item) for item in items}
    rank = {item: index for index, item in enumerate(shingle_sets)}
    representatives = {item: item for item in shingle_sets}
    for (item_a, a), (item_b, b) in combinations(shingle_sets.items(), 2):
        overlap = len(a & b)
        if overlap and overlap >= threshold * (len(a) + len(b) - overlap):
            first, second = sorted(
                [representatives[item_a], representatives[item_b]], key=rank.get
            )
            representatives = {
                item: first if rep == second else rep
                for item, rep in representatives.items()
            }
    return representatives


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def make_templated_texts(
    num_texts: int, num_words: int, num_slots: int, values_per_slot: int
) -> list[str]:
    """Generate texts from one template by filling evenly spaced slots with random values."""
    rng = random.Random(num_texts)
    template = make_random_text(num_words, num_words).split()
    slot_values = {
        i: make_random_text(i, values_per_slot).split()
        for i in range(3, num_words, num_words // num_slots)
    }
    return [
        " ".join(
            rng.choice(slot_values.get(i, [word])) for i, word in enumerate(template)
        )
        for _ in range(num_texts)
    ]
