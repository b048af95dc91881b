"""URL allowlists and blocklists, matched using a broadcast trie of reversed host labels and path segments.

Lookup cost depends on the number of labels and segments in the URL, not on the size of the lists.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_extract

from pricewright.llm.frames import ascii_lower, unwrap_row, wrap_row

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Every worker holds the trie in memory, at up to 1 KB per rule.
MAX_RULES = 1_000_000

# Trie nodes are dicts. Labels and segments never contain a slash, so these keys cannot collide with child keys.
PATHS, ENDINGS = "/paths", "/endings"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host or "/" in self.host:
            raise ValueError(f"Not a valid rule: {self}")


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the longest matching `rule`, and the `verdict`.

    A rule's length is the combined length of its host and path. Ties go to the longer host, then to block over
    allow. If no rule matches, `rule` is null and the verdict is `default`. A URL that is null or has no `://`
    gets an empty host and path and matches no rule. Rows are evaluated independently, without a shuffle.
    """
    trie_bc = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            find_longest_match(trie_bc.value, *url)
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array([match or (None, default) for match in matches], result_type)

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    parsed_df = pages.select(
        wrap_row(), ascii_lower(host).alias("host"), path.alias("path")
    )
    matched_df = parsed_df.withColumn("match", match_rules("host", "path")).select(
        "*", "match.*"
    )
    return unwrap_row(matched_df, "host", "path", "rule", "verdict")


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Build a trie keyed by reversed host labels, then by complete path segments.

    The text after a rule's last slash is stored under `ENDINGS` and matched as a segment prefix.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that can be broadcast"
        )
    trie = {}
    for rule in rules:
        host = rule.host.encode().lower().decode()
        *segments, last_segment = rule.path.split("/")
        node = trie
        for key in (
            *reversed(host.split(".")),
            PATHS,
            *segments,
            ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        if rule.verdict == BLOCK or last_segment not in node:
            node[last_segment] = (
                len(host + rule.path),
                len(host),
                host + rule.path,
                rule.verdict,
            )
    return trie


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the highest-precedence matching rule, or None if no rule matches."""
    node, matches = trie, []
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        if PATHS in node:
            matches += _iter_path_matches(node[PATHS], path)
    return max(matches)[2:] if matches else None


def _iter_path_matches(node: dict, path: str) -> Iterator[tuple]:
    for segment in path.split("/"):
        for length, rules_by_prefix in node.get(ENDINGS, {}).items():
            if entry := rules_by_prefix.get(segment[:length]):
                yield entry
        if (node := node.get(segment)) is None:
            break
