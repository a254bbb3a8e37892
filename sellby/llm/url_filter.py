"""Allow or block pages by host and path rules, without joining the pages to the rules.

Each URL expands to a few candidate *keys*: its domain suffixes combined with its path prefixes, limited to the
depths and lengths used by the rules. A Bloom filter cascade over all keys in the corpus identifies exactly which
are rules, and a second cascade over the rules identifies the block rules. The pages are never shuffled, and no task
loads the full rule list.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellby.llm.arrays import sizes_to_offsets
from sellby.llm.bloom_cascade import BloomCascade
from sellby.llm.scratch import Scratch
from sellby.llm.tasks import (
    Columns,
    flatten_struct,
    temp_column_name,
    with_computed_columns,
)
from sellby.llm.texts import list_sizes, to_list_array
from sellby.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# The cascades for this many rules take at most a few tens of megabytes.
RULES_PER_PASS = 8_000_000
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased. The path runs from
    there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` (null means empty) and `verdict` (`allow` or `block`). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host,
    then by `block` over `allow`. If no rule matches, `rule` is null and the verdict is `default`. Raises ValueError
    if a rule lacks a host or valid verdict, has `/` in its host, or has a non-empty path that does not start with `/`.

    `pages` must return the same URLs on every read. More than `rules_per_pass` rules are applied in multiple passes.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    keyed_rules, n_rules, depths, path_lengths = _validate_rules(rules)
    url = F.make_valid_utf8(F.coalesce(F.col(url_col), F.lit("")))
    parts_col = temp_column_name()
    matches_col = temp_column_name()
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    result = pages.withColumns(
        {
            parts_col: F.struct(host.alias("host"), path.alias("path")),
            matches_col: F.array(),
        }
    )
    keys = _keys(
        F.col(parts_col)["host"], F.col(parts_col)["path"], depths, path_lengths
    )

    n_passes = max(1, math.ceil(n_rules / rules_per_pass))
    candidate_keys = result.select(F.explode(keys).alias("key"))
    n_keys = pages.count() * len(depths) * len(path_lengths)
    with Scratch(pages.sparkSession, "urls") as scratch:
        for pass_index in range(n_passes):
            rule_batch = keyed_rules.filter(
                F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index
            )
            rule_batch = scratch.table(
                rule_batch.groupBy("key").agg(F.max("blocks").alias("blocks"))
            )
            rule_cascade = BloomCascade.build(
                rule_batch.select("key"), candidate_keys, n_keys, scratch
            )
            block_cascade = BloomCascade.build(
                rule_batch.filter("blocks").select("key"),
                rule_batch.select("key"),
                n_rules,
                scratch,
            )
            result = _append_matching_rules(
                materialize(result) if pass_index else result,
                matches_col,
                keys,
                rule_cascade,
                block_cascade,
            )

    def precedence_key(rule: Column) -> Column:
        return F.struct(
            F.length(rule["key"]),
            F.length(F.substring_index(rule["key"], "/", 1)),
            rule.alias("rule"),
        )

    best_match = F.array_max(F.transform(matches_col, precedence_key))["rule"]
    verdict = (
        F.when(best_match["blocks"], BLOCK)
        .when(F.size(matches_col) > 0, ALLOW)
        .otherwise(default)
    )
    result = result.withColumn(
        parts_col,
        F.col(parts_col)
        .withField("rule", best_match["key"])
        .withField("verdict", verdict),
    )
    return flatten_struct(
        result.drop(matches_col), parts_col, ["host", "path", "rule", "verdict"]
    )


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int, list[int], list[int]]:
    """Validate the rules and return (`key`, `blocks`) rows, their count, and the distinct host depths and path lengths."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    verdict = F.col("verdict")
    is_valid = (
        host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(ALLOW, BLOCK)
    )
    n_rules, n_valid, depths, path_lengths = rules.agg(
        F.count("*"),
        F.count_if(is_valid),
        F.collect_set(F.size(F.split(host, r"\."))),
        F.collect_set(F.length(path)),
    ).first()
    if n_valid < n_rules:
        raise ValueError(
            f"{n_rules - n_valid} rules lack a plain host, a path that starts with / or a known verdict"
        )
    keyed_rules = rules.select(
        F.concat(host, path).alias("key"), (verdict == BLOCK).alias("blocks")
    )
    return keyed_rules, n_rules, depths, path_lengths


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keys(
    host: Column, path: Column, depths: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    prefix_lengths = F.filter(
        F.lit(list(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )

    def build_keys(depth: int) -> Column:
        return F.transform(
            prefix_lengths,
            lambda length: F.concat(
                F.substring_index(host, ".", -depth), F.left(path, length)
            ),
        )

    return F.array_distinct(
        F.concat(F.array().cast("array<string>"), *map(build_keys, depths))
    )


def _append_matching_rules(
    pages: DataFrame,
    matches_col: str,
    keys: Column,
    rule_cascade: BloomCascade,
    block_cascade: BloomCascade,
) -> DataFrame:
    """Append the `keys` that match a rule to the array column `matches_col`, each with its `blocks` flag."""
    cascades = pages.sparkSession.sparkContext.broadcast(
        {"is_rule": rule_cascade, "blocks": block_cascade}
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidates = batch["keys"].flatten()
            match_indices = np.flatnonzero(
                cascades.value["is_rule"].contains(candidates)
            )
            matched_keys = candidates.take(match_indices)
            rules = pa.StructArray.from_arrays(
                [matched_keys, cascades.value["blocks"].contains(matched_keys)],
                ["key", "blocks"],
            )
            yield [
                to_list_array(
                    rules,
                    np.searchsorted(
                        match_indices, sizes_to_offsets(list_sizes(batch["keys"]))
                    ),
                )
            ]

    new_matches_col = temp_column_name()
    with_matches = with_computed_columns(
        pages,
        probe,
        f"{new_matches_col} array<struct<key: string, blocks: boolean>>",
        keys=keys,
    )
    return with_matches.withColumn(
        matches_col, F.concat(matches_col, new_matches_col)
    ).drop(new_matches_col)
