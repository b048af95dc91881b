"""Detect license notices, including reworded ones, with an exact set-similarity join of text blocks and templates.

Tokens are word bigrams. A block matches a template if it contains at least a given fraction of the template's
tokens. Blocks are twice the longest template's span and overlap by 50%, so every notice fits in some block.
Only built-in Spark expressions are used. The text is read once, and only tokens found in templates are shuffled.
"""

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricewright.llm.frames import (
    ascii_lower,
    doc_id,
    create_broadcast_table,
    checkpoint_and_cleanup,
    text_or_empty,
)
from pricewright.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum notice length as a multiple of its template's word count, to allow for inserted names and dates.
SPAN_FACTOR = 2


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the licenses detected in the full `text` of each input row, including duplicate rows.

    `templates` and `phrases` map license text to labels. `n_base` is the number of exact phrase matches,
    `first_word` and `last_word` are the zero-based positions of the first and last match, and `base_labels` lists
    the matched labels. `labels` also includes every template whose containment in some block is at least
    `threshold`. `score` is 1 for an exact phrase match, otherwise the highest containment of a matched template,
    or 0 if nothing matches. Null or empty text yields 0 words, null positions and empty labels.
    Columns other than `doc_id` and `text` are ignored.
    """
    token_sets = [
        (label, set(_word_bigrams(text))) for text, label in templates.items()
    ]
    if not all(tokens for _, tokens in token_sets) or not 0 < threshold <= 1:
        raise ValueError(
            "Templates need two words or more, and a threshold above 0 and up to 1"
        )
    scanned_df = checkpoint_and_cleanup(
        _scan_documents(
            documents, phrases, set().union(*(tokens for _, tokens in token_sets))
        )
    )
    stride = SPAN_FACTOR * max(
        (len(_split_words(text)) for text in templates), default=1
    )
    matches_df = containment_join(
        _block_tokens(scanned_df, stride), token_sets, threshold
    )
    row_matches_df = matches_df.groupBy("row_no").agg(
        collect_set("label").alias("found"), F.max("containment").alias("best")
    )

    phrase_positions = col("places.word")
    phrase_labels = col("places.label")
    return scanned_df.join(row_matches_df, "row_no", "left").select(
        "doc_id",
        "n_words",
        size(phrase_positions).cast("long").alias("n_base"),
        array_min(phrase_positions).cast("long").alias("first_word"),
        array_max(phrase_positions).cast("long").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(concat(phrase_labels, coalesce("found", array()))).alias(
            "labels"
        ),
        when(size(phrase_positions) > 0, 1.0)
        .otherwise(coalesce("best", lit(0.0)))
        .alias("score"),
    )


def containment_join(
    tokens_df: DataFrame, templates: list[tuple[str, set[str]]], threshold: float
) -> DataFrame:
    """Return `row_no`, `block`, `label` and `containment` for each block-template pair that meets `threshold`.

    `tokens_df` holds each block's distinct tokens that occur in any template. Candidates are generated by prefix
    filtering: with both sides sorted by ascending token frequency, the prefixes of a matching pair must intersect.
    """
    spark = tokens_df.sparkSession
    token_counts = dict(tokens_df.groupBy("token").count().collect())
    vocabulary = set().union(*(template_tokens for _, template_tokens in templates))
    token_ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda t: (token_counts.get(t, 0), t))
        )
    }
    ranks_df = create_broadcast_table(
        spark,
        [{"token": token, "rank": rank} for token, rank in token_ranks.items()],
        "token string, rank int",
    )
    block_ranks = sort_array(collect_list("rank")).alias("own")
    blocks_df = (
        tokens_df.join(ranks_df, "token").groupBy("row_no", "block").agg(block_ranks)
    )

    prefix_index = []
    for template_id, (label, template_tokens) in enumerate(templates):
        template_ranks = sorted(token_ranks[token] for token in template_tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template_ranks))
        template = {
            "template": template_id,
            "label": label,
            "wanted": template_ranks,
            "needed": min_overlap,
        }
        prefix_index += [
            template | {"rank": template_ranks[pos], "wanted_at": pos}
            for pos in range(len(template_ranks) - min_overlap + 1)
        ]
    index_schema = "template int, label string, wanted array<int>, needed int, rank int, wanted_at int"
    probes_df = blocks_df.select("*", posexplode("own").alias("own_at", "rank"))

    length_filter = size("own") >= col("needed")
    prefix_filter = col("own_at") <= size("own") - col("needed")
    max_remaining_overlap = (
        least(size("own") - F.max("own_at"), size("wanted") - F.max("wanted_at")) - 1
    )
    candidates_df = (
        probes_df.join(
            create_broadcast_table(spark, prefix_index, index_schema), "rank"
        )
        .filter(length_filter & prefix_filter)
        .groupBy("row_no", "block", "own", "template", "label", "wanted", "needed")
        .agg((count("*") + max_remaining_overlap).alias("reachable"))
        .filter(col("reachable") >= col("needed"))
    )
    overlap = size(array_intersect("own", "wanted"))
    verified_df = candidates_df.filter(overlap >= col("needed"))
    return verified_df.select(
        "row_no", "block", "label", (overlap / size("wanted")).alias("containment")
    )


def _scan_documents(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: set[str]
) -> DataFrame:
    """Extract the exact phrase matches (`places`) and template token matches (`hits`) from each text."""
    words = col("words")
    first_words = {token.split(" ")[0] for token in vocabulary} | {
        _split_words(phrase)[0] for phrase in phrases
    }

    def get_bigram(pos: Column) -> Column:
        return struct(
            pos.alias("word"),
            concat(words[pos], lit(" "), get(words, pos + 1)).alias("token"),
        )

    def find_phrase_matches(phrase: list[str], label: str) -> Column:
        match_starts = F.filter(
            "starts",
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == lit(phrase)),
        )
        return transform(
            match_starts,
            lambda pos: struct(pos.alias("word"), lit(label).alias("label")),
        )

    words_df = documents.select(
        doc_id(),
        regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    candidate_starts = F.filter(
        sequence(lit(0), size(words)),
        lambda pos: get(words, pos).isin(sorted(first_words)),
    )
    empty_matches = array().cast("array<struct<word int, label string>>")
    return words_df.withColumn("starts", candidate_starts).select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        size(words).cast("long").alias("n_words"),
        concat(
            empty_matches,
            *(
                find_phrase_matches(_split_words(phrase), label)
                for phrase, label in phrases.items()
            )
        ).alias("places"),
        F.filter(
            transform("starts", get_bigram),
            lambda bigram: bigram["token"].isin(sorted(vocabulary)),
        ).alias("hits"),
    )


def _block_tokens(scanned_df: DataFrame, stride: int) -> DataFrame:
    """Assign tokens to overlapping blocks, where block b covers word positions `[b * stride, (b + 2) * stride)`."""
    last_block = floor(col("word") / stride)
    blocks = explode(sequence(greatest(last_block - 1, lit(0)), last_block))
    return (
        scanned_df.select("row_no", inline("hits"))
        .select("row_no", blocks.alias("block"), "token")
        .distinct()
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _word_bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_split_words(text))]


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
