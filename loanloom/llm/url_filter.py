"""Match URLs against any number of allow and block rules with a sort-merge range join.

A rule's key is its reversed host followed by its path, so the URLs it matches form one interval of
keys. Intervals can nest but never partially overlap. A URL has a key for its host and for each
parent domain. Rules and URLs are sorted together in range partitions of roughly equal size, and
one sweep per partition maintains a stack of active rules. The rules are never broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
)

from loanloom.llm.texts import to_bytes, sanitize_text
from loanloom.llm.training import sample_by_hash
from loanloom.operators.joins import get_shuffle_partitions, prefilter_by_keys
from loanloom.sources.scratch import stored

RULE_SCHEMA = "host string, path string, verdict string"

# These bytes never occur in UTF-8, so they can terminate a URL's key and a rule's interval.
KEY_END = "X'FE'"
INTERVAL_END = "X'FF'"

# Range boundaries come from this many sampled keys per partition, truncated to this many bytes.
SAMPLES_PER_RANGE = 20
BOUNDARY_BYTES = 512


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _build_sort_key(labels_expr: str, path_expr: str) -> str:
    return f"binary(concat(array_join({labels_expr}, '.'), '#', {path_expr}))"


REVERSED_HOST_LABELS_EXPR = r"reverse(split(host, '\\.')) AS labels"


def parse_urls(pages_df: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Return each row's id with the ``host`` and ``path`` parsed from its ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    regex_args = "url, '://([^/?#]*)([^?#]*)'"
    return pages_df.select(
        col(id_col).alias("page_id"), sanitize_text("url").alias("url")
    ).selectExpr(
        "page_id",
        f"{_ascii_lower(f'regexp_extract({regex_args}, 1)')} AS host",
        f"regexp_extract({regex_args}, 2) AS path",
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` per page.

    ``rules_df`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host
    and then by block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rules without a host or a verdict are ignored, and a null path is treated as empty.
    Rows with null or duplicate ids are evaluated normally, and extra columns are ignored.
    """
    rules_df = stored(_build_rule_intervals(rules_df), "url-rules")
    urls_df = parse_urls(pages_df, id_col).withColumn(
        "row", monotonically_increasing_id()
    )
    urls_df = stored(urls_df, "urls")
    matches_df = _match_intervals(
        rules_df, stored(_build_url_keys(urls_df, rules_df), "url-keys")
    )
    precedence = struct(length("rule"), "depth", "rule", "verdict")
    best_matches_df = matches_df.groupBy("row").agg(F.max(precedence).alias("winner"))
    return urls_df.join(best_matches_df, "row", "left").select(
        *("page_id", "host", "path", "winner.rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _build_rule_intervals(rules_df: DataFrame) -> DataFrame:
    valid_df = rules_df.filter("host <> '' AND verdict IN ('allow', 'block')")
    valid_df = valid_df.selectExpr(
        f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    deduplicated_df = valid_df.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated_df.selectExpr("*", REVERSED_HOST_LABELS_EXPR).selectExpr(
        f"{_build_sort_key('labels', 'path')} AS key",
        "concat(host, path) AS rule",
        "verdict",
        "size(labels) AS depth",
        "length(path) AS path_length",
        "labels AS domain",
    )


def _build_url_keys(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Build each URL's join keys, salted with its row id so that a hot host can span partitions."""
    # Anything beyond the rules' maximum host depth and path length cannot affect a match.
    max_depth, max_path_length = rules_df.agg(
        F.max("depth"), F.max("path_length")
    ).first()
    depths_expr = f"sequence(1, least(size(labels), {max_depth or 1}))"
    domains_df = urls_df.selectExpr(
        "row", "path", REVERSED_HOST_LABELS_EXPR
    ).selectExpr(
        "row",
        "path",
        f"explode(transform({depths_expr}, n -> slice(labels, 1, n))) AS domain",
    )
    key_expr = _build_sort_key("domain", f"left(path, {max_path_length or 0})")
    candidates_df, _ = prefilter_by_keys(domains_df, rules_df, "domain")
    return candidates_df.selectExpr(
        f"concat({key_expr}, {KEY_END}, unhex(hex(row))) AS key", "row"
    )


def _match_intervals(rules_df: DataFrame, url_keys_df: DataFrame) -> DataFrame:
    """Return the ``row`` and the innermost matching rule for each URL key inside a rule interval."""
    n_ranges = get_shuffle_partitions(url_keys_df)
    keys_df = url_keys_df.select("key").union(rules_df.select("key"))
    sample = sample_by_hash(keys_df, "key", n_ranges * SAMPLES_PER_RANGE)
    sample = sample.select(substring("key", 1, BOUNDARY_BYTES)).toArrow().column(0)
    sorted_keys = np.sort(sample.to_numpy())
    boundaries = sorted_keys[
        np.arange(1, n_ranges if len(sorted_keys) else 1) * len(sorted_keys) // n_ranges
    ]

    def get_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, to_bytes(keys), side="right"), pa.int32()
        )

    range_id_udf = arrow_udf(get_range_ids, "int")
    range_ids = sequence(
        range_id_udf("key"), range_id_udf(F.expr(f"concat(key, {INTERVAL_END})"))
    )
    replicated_df = rules_df.select(
        "key", "depth", "rule", "verdict", range_ids.alias("range")
    )
    replicated_df = replicated_df.withColumn("range", explode("range"))
    union_df = replicated_df.unionByName(
        url_keys_df.withColumn("range", range_id_udf("key")), allowMissingColumns=True
    )
    sorted_df = (
        union_df.repartitionById(n_ranges, "range")
        .sortWithinPartitions("key")
        .drop("range")
    )
    return sorted_df.mapInArrow(
        sweep_range, "row long, depth int, rule string, verdict string"
    )


def sweep_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URL keys to rules in one sorted partition. Rules are the records with a null ``row``."""
    stack: list[tuple[bytes, list]] = []
    for batch in batches:
        projected = batch.select(["row", "depth", "rule", "verdict"])
        matches = []
        for key, row_id, *rule in zip(
            batch["key"].to_pylist(), *projected.to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if row_id is None:
                stack.append((key, rule))
            elif stack:
                matches.append((row_id, *stack[-1][1]))
        if matches:
            yield pa.record_batch(list(zip(*matches)), schema=projected.schema)
