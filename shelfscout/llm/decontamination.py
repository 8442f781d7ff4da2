"""Finding benchmark items inside documents, with built-in functions only.

An item has leaked into a document that contains at least a given share of its word shingles. The
Jaccard similarity of such a pair is tiny, so the search is asymmetric: items are sketched by their
least shingle hashes, and every shingle of the corpus probes those sketches.

Items are partitioned by size, in powers of two. A partition's sketches are longer than the number
of shingles that its largest item may lack, so a leaked item is certain to be hit, however long
the document. Candidates with enough hits are verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from shelfscout.llm import corpus
from shelfscout.llm.workspace import Workspace, materialize
from shelfscout.scaling.skew import lookup

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sketch entries beyond those that may be missed. More of them mean fewer false candidates.
EXTRA_SKETCH_HASHES = 4

# An index of more rows than this is joined by a shuffle instead of being broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# Shuffles are as wide as the corpus needs, which would scatter a benchmark over tiny files.
ITEMS_PER_FILE = 50_000


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0).alias("words")


def _explode_shingles(
    rows: DataFrame, widths: Sequence[int], applies: str = "size(words) >= {}"
) -> DataFrame:
    """Replace ``words`` by one row per ``shingle`` of each width that applies to the row."""

    def of_width(width: int) -> DataFrame:
        count = expr(f"IF({applies.format(width)}, size(words) - {width - 1}, 0)")
        shifted = [F.slice("words", i + 1, count).alias(f"w{i}") for i in range(width)]
        runs = rows.withColumn("run", explode(arrays_zip(*shifted)))
        shingle = concat_ws(" ", *(f"run.w{i}" for i in range(width)))
        return runs.withColumn("shingle", shingle).drop("words", "run")

    return reduce(DataFrame.union, map(of_width, widths))


def _build_sketch_index(shingles: DataFrame, share: Fraction) -> DataFrame:
    """The sketches: per ``item`` and ``hash``, the hits that a candidate needs.

    Shingles that many items share, such as a question template, rank last.
    """
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    upper = "CAST(pow(2, ceil(log2(size))) AS BIGINT)"
    missable = (
        f"{upper} * {share.denominator - share.numerator} DIV {share.denominator}"
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("holders", "hash"))
    return (
        lookup(shingles, holders, ["shingle"])
        .withColumn("hash", xxhash64("shingle"))
        .withColumn(
            "sketch_size", expr(f"least(size, {missable} + {EXTRA_SKETCH_HASHES})")
        )
        .withColumn("rank", rank)
        .filter("rank <= sketch_size")
        .selectExpr(
            "hash", "item", "needed", "sketch_size - (size - needed) AS min_hits"
        )
    )


def _find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    broadcast_rows: int,
) -> DataFrame:
    """The ``containment`` of every leaked ``item_id`` in a document ``key``."""
    share = corpus.threshold_to_fraction(threshold)
    texts = corpus.to_keyed_texts(docs)
    files = benchmark.count() // ITEMS_PER_FILE + 1
    with Workspace(docs.sparkSession) as work:

        def compact_table(rows: DataFrame) -> DataFrame:
            return work.table(rows.repartition(files))

        items = compact_table(
            benchmark.select(col("item_id").cast("bigint"), _tokenize(corpus.text()))
            .filter("size(words) > 0")
            .distinct()
            .withColumn("width", least(size("words"), lit(width)))
            .withColumn("item", monotonically_increasing_id())
        )
        widths = [row.width for row in items.select("width").distinct().collect()] or [
            width
        ]
        rounding = share.denominator - 1
        item_shingles = compact_table(
            _explode_shingles(items, widths, "width = {}")
            .distinct()
            .withColumn("size", F.count("*").over(Window.partitionBy("item")))
            .withColumn(
                "needed",
                expr(
                    f"(size * {share.numerator} + {rounding}) DIV {share.denominator}"
                ),
            )
        )
        index = compact_table(_build_sketch_index(item_shingles, share))
        index = index.hint("broadcast" if index.count() <= broadcast_rows else "merge")

        worded = texts.select("key", _tokenize(col("text"))).withColumn(
            "length", size("words")
        )
        candidates = work.table(
            _explode_shingles(worded, widths)
            .select("key", "length", xxhash64("shingle").alias("hash"))
            .join(index, "hash")
            .filter("length >= needed")
            .groupBy("key", "item", "min_hits")
            .count()
            .filter("count >= min_hits")
            .select("key", "item")
        )

        suspects = texts.join(candidates, "key", "left_semi").select(
            "key", _tokenize(col("text"))
        )
        return materialize(
            lookup(candidates, item_shingles, ["item"], "inner")
            .join(
                _explode_shingles(suspects, widths).hint("merge"),
                ["key", "shingle"],
                "left_semi",
            )
            .groupBy("key", "item", "item_id", "size", "needed")
            .count()
            .filter("count >= needed")
            .selectExpr("key", "item_id", "count / size AS containment")
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, the leaked ``item_ids``, ``max_containment``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits in lower
    case. An item shorter than a shingle must occur whole, and one without words matches nothing.
    An item without an id contaminates but is not listed. Repeated items count once, and a
    repeated row gets the same result each time.
    """
    found = (
        _find_leaked_items(docs, benchmark, shingle_words, threshold, broadcast_rows)
        .groupBy("key")
        .agg(collect_set("item_id").alias("items"), F.max("containment").alias("most"))
    )
    return (
        docs.select(corpus.document_key())
        .join(found, "key", "left")
        .selectExpr(
            "key.doc_id",
            "most IS NOT NULL AS contaminated",
            "nvl(sort_array(items), array()) AS item_ids",
            "nvl(most, 0D) AS max_containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """The rows, with all their columns, in which ``contamination`` finds nothing."""
    leaks = _find_leaked_items(
        docs, benchmark, shingle_words, threshold, MAX_BROADCAST_ROWS
    )
    return corpus.to_keyed_rows(docs).join(leaks, "key", "left_anti").select("row.*")
