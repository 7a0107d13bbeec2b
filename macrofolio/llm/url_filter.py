"""Match URLs against allow and block rules, scaling to many millions of rules.

The rules are indexed in a :class:`DigestArray`, so the pages are never shuffled. The index has one
entry per rule, plus one per host listing the lengths of that host's rule paths. Each URL is
therefore looked up only under the few keys that could match it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_count,
    regexp_extract,
    translate,
    when,
)

from macrofolio.errors import InvalidInputError
from macrofolio.llm.digest_array import DigestArray
from macrofolio.llm.workers import chunked_udf, sanitize_text
from macrofolio.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This prefix never occurs in a host or path, so host keys cannot collide with rule keys.
_HOST_ENTRY = "#"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = 4 << 30,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row's ``url``.

    A rule has a ``host``, a ``path`` that is empty or begins with a slash, and a ``verdict``. It
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, then the longer host, then ``block`` if a rule has conflicting verdicts.
    Hosts are compared ignoring ASCII case; paths are case-sensitive. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs may be
    of any length, duplicate rows get the same result, either table may be empty, and input columns
    with the four output names are replaced. Rules without a host are ignored and a null path is
    treated as empty. Any other malformed rule, or an index larger than ``max_index_bytes``, raises
    ``InvalidInputError``.
    """
    rules, most_labels = _validate_rules(rules)
    index = DigestArray.build(_build_index_entries(rules), max_index_bytes)
    match = partial(_match_rules, index, most_labels)
    match_udf = chunked_udf(pages.sparkSession, match, "rule string, verdict string")
    url = sanitize_text("url")
    url_parts = {
        "host": _lowercase_host(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    evaluated = pages.withColumns(url_parts).withColumn(
        "rule", match_udf("host", "path")
    )
    verdict = coalesce("rule.verdict", lit(default))
    return evaluated.withColumns({"rule": col("rule.rule"), "verdict": verdict})


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return the validated, normalized rules and the maximum number of DNS labels in any host."""
    host = col("host")
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    normalized = rules.filter(host != "").select(
        _lowercase_host(host).alias("host"), path.alias("path"), verdict
    )
    normalized = checkpoint(normalized)
    is_valid = (
        verdict.isin(ALLOW, BLOCK) & ~host.rlike("[/?#]") & path.rlike(r"^(/|\z)")
    )
    invalid_count, max_dots = normalized.agg(
        count("*") - count_if(is_valid), F.max(regexp_count(host, lit(r"\.")))
    ).first()
    if invalid_count:
        raise InvalidInputError(
            f"{invalid_count} rules have a malformed host, path or verdict"
        )
    return normalized, (max_dots or 0) + 1


def _build_index_entries(rules: DataFrame) -> DataFrame:
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    lengths = concat_ws(" ", collect_set(F.length("path").cast("string")))
    per_rule = rules.groupBy(concat("host", "path").alias("key"))
    per_host = rules.groupBy(concat(lit(_HOST_ENTRY), "host").alias("key"))
    return per_rule.agg(verdict.alias("value")).union(
        per_host.agg(lengths.alias("value"))
    )


def _candidate_rules_by_host(
    index: DigestArray, most_labels: int, hosts: set[str]
) -> dict[str, list[tuple[str, int]]]:
    """Map each host to the (domain, path length) of its candidate rules, in precedence order."""
    domains = []
    for host in hosts:
        labels = host.rsplit(".", most_labels)[-most_labels:]
        domains += [(host, ".".join(labels[start:])) for start in range(len(labels))]
    path_lengths = index.get([_HOST_ENTRY + domain for _, domain in domains])
    candidates = defaultdict(list)
    for (host, domain), lengths in zip(
        domains, path_lengths.to_numpy(zero_copy_only=False)
    ):
        candidates[host] += [
            (domain, int(length)) for length in (lengths or "").split()
        ]
    for host_candidates in candidates.values():
        host_candidates.sort(
            key=lambda rule: (len(rule[0]) + rule[1], len(rule[0])), reverse=True
        )
    return candidates


def _match_rules(
    index: DigestArray, most_labels: int, hosts: pa.Array, paths: pa.Array
) -> pa.Array:
    hosts, paths = (column.to_numpy(zero_copy_only=False) for column in (hosts, paths))
    candidates = _candidate_rules_by_host(index, most_labels, set(hosts))
    row_indices, keys = [], []
    for row_index, (host, path) in enumerate(zip(hosts, paths)):
        for domain, length in candidates[host]:
            if length <= len(path):
                row_indices.append(row_index)
                keys.append(domain + path[:length])
    verdicts = index.get(keys)
    hits = np.flatnonzero(verdicts.is_valid().to_numpy(zero_copy_only=False))
    matched_rows, first_hit = np.unique(
        np.array(row_indices, np.int64)[hits], return_index=True
    )
    best_match = np.full(len(hosts), -1)
    best_match[matched_rows] = hits[first_hit]
    results = pa.StructArray.from_arrays(
        [pa.array(keys, pa.string()), verdicts], ["rule", "verdict"]
    )
    return results.take(pa.array(best_match, mask=best_match < 0))
