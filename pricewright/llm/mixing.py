"""Mixes sources to target weights by systematic sampling, with built-in expressions only.

The documents of a source stand in a line, ordered by size. Their expected copies are summed along it, starting
at one random offset, and a document is emitted once for each integer that its step crosses. So it gets its
expected copies rounded up or down, and the source misses its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricewright.functions.vectors import literal_array
from pricewright.llm.frames import (
    ROW_COL,
    doc_id,
    create_broadcast_table,
    checkpoint_and_cleanup,
    unwrap_row,
    text_or_empty,
    with_global_index,
    wrap_row,
)

# Weights by source name, or weights to deal out in turn to the sources in the order of their names.
Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents of one source and size are lined up in this many parts, since they may be much of the corpus.
NUM_SALTS = 256
STRATUM_COLS = ["source", "size", "salt"]
# Decimals add up exactly, in whatever order.
EXPECTED_COPIES_TYPE = "decimal(18, 12)"


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """For every row: `doc_id`, `size`, `source_size`, its source's `target`, the words `taken` and the `copies`.

    Sizes count words; a null text has none. The sources divide `share` times all words by weight. A target stops
    at `max_epochs` times its source's size, and the excess goes to the other sources by weight. Null is a source
    of its own, the last in order. A source without words or without a weight gets nothing.

    Repeated rows are drawn one by one. Ties in size go by `doc_id` and text, so that reruns agree, whatever the
    partitioning. Columns other than `doc_id`, `text` and `source` are ignored.
    """
    sized = checkpoint_and_cleanup(_with_word_counts(documents))
    drawn = _sample_copies(
        sized, _build_strata(sized, weights, share, max_epochs, seed), col("doc_id")
    )
    taken = col("copies") * col("size")
    return drawn.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Each row, with all its columns unchanged, as many times as `plan_mix` gives it copies."""
    stretches = _build_strata(
        _with_word_counts(documents), weights, share, max_epochs, seed
    )
    drawn = _sample_copies(
        _with_word_counts(documents, wrap_row()),
        stretches,
        col("doc_id"),
        xxhash64(col(ROW_COL).cast("string")),
    )
    return unwrap_row(
        drawn.select(ROW_COL, explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add the `target` to a table of `source_size` and `weight`, by raising the words per weight until none is over."""
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    level, were_full = 0.0, None
    while True:
        is_full = weight * level >= limit
        total, n_full, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, limit)),
            F.sum(when(~is_full, weight)),
        ).first()
        if n_full == were_full or not open_weight:
            return sources.withColumn("target", least(weight * level, limit))
        level = max(level, (share * total - (full_words or 0)) / open_weight)
        were_full = n_full


def _with_word_counts(documents: DataFrame, *carried: Column) -> DataFrame:
    """`source` becomes a struct, which joins as equal when null and sorts null last."""
    name = col("source").cast("string")
    return documents.select(
        *carried,
        doc_id(),
        struct(name.isNull().alias("unnamed"), name.alias("name")).alias("source"),
        coalesce(regexp_count(text_or_empty(), lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        pmod(xxhash64(doc_id(), text_or_empty()), lit(NUM_SALTS)).alias("salt"),
    )


def _build_strata(
    sized: DataFrame, weights: Weights, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """For each stretch of the line: the `expected` copies of a document, and the sum at which the stretch `begins`.

    No window sees more rows than a source has distinct sizes, which is below the square root of twice its words.
    """
    counts = checkpoint_and_cleanup(
        sized.groupBy(*STRATUM_COLS).agg(count("*").alias("n"))
    )
    sources = counts.groupBy("source").agg(
        F.sum(col("size") * col("n")).alias("source_size")
    )
    targets = compute_source_targets(_with_weights(sources, weights), share, max_epochs)

    def rows_before(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])) - col(
            "n"
        )

    by_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    by_size = by_size.select(
        "source", "size", rows_before("source", "size").alias("smaller")
    ).join(targets, "source")
    before = (col("smaller") + rows_before(*STRATUM_COLS)).cast("decimal(18, 0)")
    expected = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        EXPECTED_COPIES_TYPE
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**12)) / 10**12).cast(
        EXPECTED_COPIES_TYPE
    )
    return counts.join(by_size, ["source", "size"]).select(
        *STRATUM_COLS,
        "source_size",
        "target",
        expected.alias("expected"),
        (offset + before * expected).alias("begins"),
    )


def _sample_copies(sized: DataFrame, stretches: DataFrame, *order: Column) -> DataFrame:
    so_far = (
        Window.partitionBy(*STRATUM_COLS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = col("begins").cast("decimal(32, 12)") + F.sum("expected").over(so_far)
    lined_up = sized.join(stretches, STRATUM_COLS).withColumn("reached", reached)
    crossed = floor("reached") - floor(col("reached") - col("expected"))
    return lined_up.withColumn("copies", crossed.cast("long"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add `weight`. Sources may be as many as hosts, so they are not collected."""
    if isinstance(weights, Mapping):
        rows = [{"name": name, "weight": weight} for name, weight in weights.items()]
        named = create_broadcast_table(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(
            named, col("source.name").eqNullSafe(named["name"]), "left"
        )
        return checkpoint_and_cleanup(joined.drop("name").fillna({"weight": 0.0}))
    in_turn = literal_array(weights)[(col("place") % len(weights)).cast("int")]
    return (
        with_global_index(sources, "source").withColumn("weight", in_turn).drop("place")
    )
