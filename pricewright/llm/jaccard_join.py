"""Near-duplicate clustering with an exact, vertically partitioned Jaccard similarity join on word shingles.

Shingles are ordered globally, rarest first, and the ordering is split into fragments. Each set is stored as one
segment per fragment. The overlap of a candidate pair is computed per fragment and then summed.

Three optimisations keep the cost near linear without dropping any edge that would change a cluster:

- Documents with too many unique shingles are pruned first, and identical sets are deduplicated before the join.
- Prefix and positional filtering: candidates must share a prefix shingle at a position that allows enough overlap.
- Each set is first compared with leaders, the most representative sets containing its prefix shingles. This connects
  a group of near-duplicates in a few comparisons per member, leaving only cross-cluster candidates to verify.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    percentile,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from pricewright.llm.components import connected_components
from pricewright.llm.frames import (
    ROW_KEY_COLS,
    broadcast_if_small,
    doc_id,
    row_key_columns,
    checkpoint_and_cleanup,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from pricewright.llm.shingles import find_singletons, shingle_text

PAIR_COLS = ["set_id", "other_id"]
# A shingle's rank stores log2 of its frequency in the high bits and this many bits of its hash in the low bits.
HASH_BITS = 57
# Ranks are bucketed into at most 2,048 cells, and fragment boundaries fall between cells.
CELL_SHIFT = HASH_BITS - 5


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component, for every row.

    A document's set holds the distinct `width`-word shingles of its full, ASCII-lower-cased `text`, or a single
    shingle if it has fewer words. Two documents are linked if their Jaccard similarity is at least `threshold`.
    Null or blank texts have an empty set and match nothing. Repeated rows match each other. A null id is used as
    `component_id` only if the component has no other. Other columns are ignored; `fragments` does not affect results.
    """
    members = _assign_clusters(documents, width, threshold, fragments)
    return members.select(
        "doc_id",
        "n_shingles",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_components` cluster, with all columns unchanged."""
    duplicates = _assign_clusters(documents, width, threshold, fragments).filter(
        "class_size > 1"
    )
    is_canonical = (col("key_id") == col("keeper.key_id")) & (
        col("key_hash") == col("keeper.key_hash")
    )
    keep_flags = broadcast_if_small(
        duplicates.select(*ROW_KEY_COLS, is_canonical.alias("stays")).distinct()
    )
    flagged_df = documents.select(wrap_row(), *row_key_columns()).join(
        keep_flags, ROW_KEY_COLS, "left"
    )
    return unwrap_row(
        flagged_df.filter("stays IS NULL").union(
            flagged_df.filter("stays").dropDuplicates(ROW_KEY_COLS)
        )
    )


def jaccard_links(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return all `jaccard_components` edges between distinct sets, and the representative document of each row's set.

    The schemas are (`doc_id`, `other_id`, `jaccard`) and (`doc_id`, `representative_id`). Identical sets are not
    expanded into pairs, but mutually similar sets are, so prefer `jaccard_components` when clusters are enough.
    """
    exact_threshold = _as_fraction(threshold)
    df, sets = _deduplicate_sets(documents, width, exact_threshold)
    segments = checkpoint_and_cleanup(
        split_into_segments(sets, exact_threshold, fragments)
    )
    candidates = cross_cluster_candidate_pairs(
        _explode_prefixes(
            segments.withColumn("class_id", col("set_id")), exact_threshold
        )
    )
    doc_ids = sets.select("set_id", "first.doc_id")
    pairs = similar_pairs(candidates, segments, exact_threshold).join(
        doc_ids.toDF("other_id", "other"), "other_id"
    )
    pair_ids = array_sort(array("doc_id", "other"))
    edges = pairs.join(doc_ids, "set_id").select(
        pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id"), "jaccard"
    )
    representative = coalesce("first.doc_id", "doc_id").alias("representative_id")
    return edges, _join_on_digest(df, sets.select("digest", "first")).select(
        "doc_id", representative
    )


def split_into_segments(
    sets: DataFrame, threshold: Fraction, fragments: int
) -> DataFrame:
    """Split each of `sets` (`set_id`, `shingles`) into one segment of sorted `ranks` per `fragment`.

    Shingles unique to one set sort first and are omitted; `n_own` counts them. `start` is the offset of the
    segment within its set. Sets with too few shared shingles to reach `threshold` are dropped entirely.
    """
    postings = sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("hash"),
    )
    rank = shiftleft(floor(log2("count")), HASH_BITS) + shiftrightunsigned(
        "hash", 64 - HASH_BITS
    )
    shared_shingles = checkpoint_and_cleanup(
        postings.groupBy("hash").count().filter("count > 1")
    )

    # Choose boundaries that give each fragment roughly the same number of postings.
    cell = shiftright(rank, CELL_SHIFT)
    quantiles = [i / fragments for i in range(1, fragments + 1)]
    boundaries = (
        shared_shingles.agg(percentile(cell, quantiles, col("count"))).first()[0] or []
    )
    fragment = sum(
        (
            (shiftright("rank", CELL_SHIFT) > boundary).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )
    ranked_df = (
        postings.join(shared_shingles, "hash")
        .select("set_id", "size", rank.alias("rank"))
        .repartition("set_id")
    )
    segments = ranked_df.groupBy("set_id", "size", fragment.alias("fragment")).agg(
        sort_array(collect_list("rank")).alias("ranks")
    )

    set_window = Window.partitionBy("set_id")
    segment_length = F.size("ranks")
    segments = segments.withColumns(
        {
            "n_own": col("size") - F.sum(segment_length).over(set_window),
            "start": col("size")
            - F.sum(segment_length).over(set_window.orderBy(desc("fragment"))),
            "rarest": shiftright(F.min(col("ranks")[0]).over(set_window), HASH_BITS),
        }
    )
    return segments.filter(col("n_own") < _prefix_length(threshold))


def similar_pairs(
    pairs: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sum the per-fragment overlaps of `pairs` and return those with a `jaccard` of at least `threshold`."""
    left = segments.select("set_id", "size", "fragment", "ranks")
    right = left.toDF("other_id", "other_size", "fragment", "other_ranks")
    segment_pairs = pairs.join(left, "set_id").join(right, ["other_id", "fragment"])
    partial_overlaps = segment_pairs.withColumn(
        "partial", F.size(array_intersect("ranks", "other_ranks"))
    )
    overlaps = partial_overlaps.groupBy(*PAIR_COLS, "size", "other_size").agg(
        F.sum("partial").alias("overlap")
    )
    union_size = col("size") + col("other_size") - col("overlap")
    matches = overlaps.filter(
        col("overlap") * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(*PAIR_COLS, (col("overlap") / union_size).alias("jaccard"))


def cluster_sets(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `connected_components` of the sets' similarity graph."""
    prefixes = _explode_prefixes(segments, threshold)
    leader_edges = similar_pairs(
        leader_candidate_pairs(prefixes, threshold), segments, threshold
    )
    initial_clusters = connected_components(leader_edges.select(PAIR_COLS))
    candidates = checkpoint_and_cleanup(
        cross_cluster_candidate_pairs(
            _explode_prefixes(_with_cluster_id(segments, initial_clusters), threshold)
        )
    )
    if candidates.isEmpty():
        return initial_clusters
    new_edges = checkpoint_and_cleanup(
        similar_pairs(candidates, segments, threshold).select(PAIR_COLS)
    )
    return (
        initial_clusters
        if new_edges.isEmpty()
        else connected_components(initial_clusters.union(new_edges))
    )


def leader_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with the most representative set for each of its prefix shingles and compatible size bands."""
    size_band = floor(log("size") / max(-math.log(threshold) / 2, 0.01))
    leader_priority = struct(-col("n_own"), "rarest", "size", "set_id", "reach")
    leaders = prefixes.groupBy("rank", size_band).agg(
        F.max(leader_priority).alias("leader")
    )
    leaders = leaders.select("rank", "leader.set_id", "leader.size", "leader.reach")
    pairs = prefixes.join(
        checkpoint_and_cleanup(
            leaders.toDF("rank", "other_id", "other_size", "other_reach")
        ),
        "rank",
    )
    return (
        pairs.filter(_passes_positional_filter())
        .filter("set_id != other_id")
        .select(PAIR_COLS)
        .distinct()
    )


def cross_cluster_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all candidate pairs whose sets have different `class_id`s.

    At least one set in such a pair is outside the shingle's most frequent cluster, so only those sets probe the join.
    They are joined first to the shingle's distinct (size, reach) values, then to the sets with compatible values.
    """
    profiles = checkpoint_and_cleanup(
        prefixes.groupBy("rank", "class_id", "size", "reach").count()
    )
    cluster_counts = profiles.groupBy("rank", "class_id").agg(
        F.sum("count").alias("count")
    )
    rank_stats = cluster_counts.groupBy("rank").agg(
        max_by("class_id", "count").alias("main"), count("*").alias("classes")
    )
    probes = prefixes.join(
        checkpoint_and_cleanup(rank_stats.filter("classes > 1")), "rank"
    ).filter("class_id != main")

    profile_cols = ["rank", "other_class", "other_size", "other_reach"]
    size_groups = profiles.groupBy(
        "rank", col("size").alias("other_size"), col("reach").alias("other_reach")
    ).agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("highest"))
    compatible_probes = (
        probes.join(size_groups, "rank")
        .filter(_passes_positional_filter())
        .filter("class_id != lowest OR class_id != highest")
    )
    other_prefixes = prefixes.select(
        "rank", "class_id", "size", "reach", "set_id"
    ).toDF(*profile_cols, "other_id")
    pairs = compatible_probes.join(
        other_prefixes, ["rank", "other_size", "other_reach"]
    ).filter("class_id != other_class")
    pair_ids = least("set_id", "other_id").alias("set_id"), greatest(
        "set_id", "other_id"
    ).alias("other_id")
    return pairs.select(*pair_ids).distinct()


def _deduplicate_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with `n_shingles` and their set's `digest` (null for singletons), and the distinct sets."""
    df = documents.select(doc_id(), *row_key_columns(), text_or_empty())
    df = df.join(
        broadcast_if_small(find_singletons(df, width, threshold)), ROW_KEY_COLS, "left"
    )
    candidate_text = when(col("n_shingles").isNull(), col("text")).otherwise("")
    size = (
        coalesce("n_shingles", F.size("set.shingles")).cast("long").alias("n_shingles")
    )
    df = checkpoint_and_cleanup(
        df.withColumn("set", shingle_text(candidate_text, width)).select(
            "doc_id", *ROW_KEY_COLS, size, "set.*"
        )
    )

    precedence = struct(col("doc_id").isNull(), "doc_id", *ROW_KEY_COLS)
    by_digest = df.filter("digest IS NOT NULL").groupBy("digest")
    sets = by_digest.agg(
        F.min(precedence).alias("first"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    return df.drop("shingles"), checkpoint_and_cleanup(
        sets.withColumn("set_id", monotonically_increasing_id())
    )


def _assign_clusters(
    documents: DataFrame, width: int, threshold: float, fragments: int
) -> DataFrame:
    """Return each row with `n_shingles` and, unless pruned before the join, its cluster's `keeper` and `class_size`."""
    exact_threshold = _as_fraction(threshold)
    df, sets = _deduplicate_sets(documents, width, exact_threshold)
    components = cluster_sets(
        checkpoint_and_cleanup(split_into_segments(sets, exact_threshold, fragments)),
        exact_threshold,
    )
    sets = checkpoint_and_cleanup(_with_cluster_id(sets.drop("shingles"), components))
    clusters = sets.groupBy("class_id").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return _join_on_digest(
        df,
        sets.join(checkpoint_and_cleanup(clusters), "class_id").select(
            "digest", "keeper", "class_size"
        ),
    )


def _join_on_digest(df: DataFrame, sets: DataFrame) -> DataFrame:
    """Left join on `digest` without shuffling singletons, which have a null digest and make up most rows."""
    return df.join(sets, "digest").unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _explode_prefixes(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `rank` in each set's prefix, with its `reach`.

    `reach` is the size of the largest set that can still match this one if they share no earlier shingle.
    """
    prefix_ranks = F.slice(
        "ranks",
        1,
        greatest(_prefix_length(threshold) - col("start"), lit(0)).cast("int"),
    )
    postings = segments.select("*", posexplode(prefix_ranks).alias("place", "rank"))
    numerator, denominator = threshold.as_integer_ratio()
    return postings.withColumn(
        "reach",
        expr(
            f"(size - start - place) * {numerator + denominator} DIV {numerator} - size"
        ),
    )


def _prefix_length(threshold: Fraction) -> Column:
    """Return the prefix filter length: a set cannot match another that shares none of this many of its shingles."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"size * {denominator - numerator} DIV {denominator} + 1")


def _passes_positional_filter() -> Column:
    return (col("other_size") <= col("reach")) & (col("size") <= col("other_reach"))


def _with_cluster_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components.toDF("set_id", "class_id"), "set_id", "left")
    return joined_df.withColumn("class_id", coalesce("class_id", "set_id"))
