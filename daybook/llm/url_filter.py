"""URL filtering with host and path allowlists and blocklists of any size."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    left,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from daybook.frames import unique_column_name
from daybook.llm.batches import to_lists
from daybook.llm.digest_array import ABSENT, DigestArray, build_digest_array
from daybook.llm.text import (
    ascii_lower,
    extract_host,
    extract_path,
    coerce_to_text,
    expand_struct,
)

# In ascending precedence: "block" overrides "allow" for the same host and path.
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class UrlRules:
    """Rules keyed by host plus path, with their distinct host label counts and path lengths."""

    table: DigestArray
    host_depths: list[int]
    path_lengths: list[int]


def compile_rules(rules: DataFrame, **layout: int) -> UrlRules:
    """Index ``host``, ``path`` and ``verdict`` rules, passing ``layout`` to ``build_digest_array``.

    A null or empty path covers the whole host, and a missing leading slash is added. Rules without
    a host are skipped, duplicates are merged, and an unknown verdict raises ``ValueError``.
    """
    path = regexp_replace(coerce_to_text("path"), "^(?=[^/])", "/")
    verdict_index = array_position(lit(list(VERDICTS)), coerce_to_text("verdict")) - 1
    cleaned = rules.select(
        ascii_lower(coerce_to_text("host")), path, verdict_index.cast("int")
    )
    cleaned = cleaned.toDF("host", "path", "value").filter("host != ''")
    depths, lengths, n_invalid = cleaned.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(length("path")),
        count_if(col("value") < 0),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than {' or '.join(VERDICTS)}"
        )
    entries = cleaned.groupBy(concat("host", "path").alias("key")).agg(
        F.max("value").alias("value")
    )
    return UrlRules(
        build_digest_array(entries, **layout), sorted(depths), sorted(lengths)
    )


def classify_urls(
    pages: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    with ties broken by the longer host. Unmatched URLs get the ``default`` verdict. Pages are not
    shuffled, so a hot host causes no skew.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Lookups per
    URL are bounded by the rules' distinct host depths and path lengths, regardless of URL length.
    Duplicate rows get the same verdict, and existing output columns are replaced.
    """

    def lookup_keys(keys: pa.Array, digests: pa.Array) -> pa.Array:
        values = rules.table.find(keys.flatten(), digests.flatten().to_numpy())
        return to_lists(values, keys.value_lengths().to_numpy())

    def build_match(key: Column, value: Column) -> Column:
        precedence = (length(key), length(substring_index(key, "/", 1)))
        verdict = lit(list(VERDICTS))[value].alias("verdict")
        return when(value != ABSENT, struct(*precedence, key.alias("rule"), verdict))

    url = coerce_to_text("url")
    keys_col = unique_column_name("keys", pages)
    parsed = expand_struct(
        pages, struct(extract_host(url).alias("host"), extract_path(url).alias("path"))
    )
    digests = transform(keys_col, lambda key: rules.table.digest(key))
    values = arrow_udf(lookup_keys, "array<int>")(keys_col, digests)
    best_match = array_max(zip_with(keys_col, values, build_match))
    decision = struct(
        best_match["rule"].alias("rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
    )
    return expand_struct(
        parsed.withColumn(keys_col, _candidate_keys(rules)), decision
    ).drop(keys_col)


def _candidate_keys(rules: UrlRules) -> Column:
    """Build host suffix + path prefix keys for the host depths and path lengths in ``rules``."""
    depths, lengths = (
        lit(n).cast("array<int>") for n in (rules.host_depths, rules.path_lengths)
    )
    host_suffixes = array_distinct(
        transform(
            depths, lambda n: call_function("substring_index", "host", lit("."), -n)
        )
    )
    prefix_lengths = F.filter(lengths, lambda n: n <= length("path"))

    def append_path_prefixes(host: Column) -> Column:
        return transform(prefix_lengths, lambda n: concat(host, left("path", n)))

    return flatten(transform(host_suffixes, append_path_prefixes))
