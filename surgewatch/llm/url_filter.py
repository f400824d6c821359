"""Allow or block URLs using host and path rules, without joining the pages to the rules.

Each URL is expanded into candidate rules: every combination of a host suffix, a path prefix with the length of
some rule's path, and a verdict. The candidate keys of all pages form the universe of a Bloom cascade over the
actual rules, which gives an exact membership test for those keys. Only Spark SQL functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.bloom_cascade import BloomCascade
from surgewatch.llm.frames import saved, unique_column_name

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule` and `verdict`, without dropping or shuffling pages.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased, and the path from there
    to the next `?` or `#`. Both are empty for a null URL or one without `://`.

    A rule (verdict, host, path) matches its host and all subdomains if its path is a prefix of the URL's. The
    longest matching `rule` (host plus path) sets the verdict; ties go to the longer host, then to `block`.
    If none matches, `rule` is null and the verdict is `default`. A null rule path is treated as empty. Rules with
    no host or an unknown verdict are ignored, and duplicates count once. The result is exact for the given `pages`,
    which must not change before it is read. `max_bytes` limits each cascade, at about two bytes per rule. Larger
    rule sets are sharded across cascades, with the pages materialised in between so no plan holds more than one.
    """
    rules = rules.withColumns(
        {"host": _lower_case(F.col("host")), "path": F.coalesce("path", F.lit(""))}
    )
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    max_labels, path_lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(F.collect_set(F.length("path"))),
    ).first()

    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_case(host), "path": path})
    candidates = _candidate_rules(
        F.col("host"), F.col("path"), max_labels or 1, path_lengths or [0]
    )
    cascades = BloomCascade.shards(
        rules.select(_rule_key(F.struct("verdict", "host", "path")).alias("key")),
        parsed.select(F.explode(F.transform(candidates, _rule_key)).alias("key")),
        max_bytes,
    )
    result = parsed
    best_match_col = unique_column_name(parsed, "best")
    for shard_index, cascade in enumerate(cascades):
        longest_match = _longest_matching_rule(candidates, cascade)
        if shard_index:
            result = saved(result, "judged-pages")
            longest_match = F.greatest(best_match_col, longest_match)
        result = result.withColumn(best_match_col, longest_match)
    verdict = F.coalesce(F.col(best_match_col)["verdict"], F.lit(default))
    return result.withColumns(
        {"rule": F.col(best_match_col)["rule"], "verdict": verdict}
    ).drop(best_match_col)


def _longest_matching_rule(rules: Column, cascade: BloomCascade) -> Column:
    return F.array_max(
        F.transform(
            F.filter(rules, lambda rule: cascade.contains(_rule_key(rule))),
            _precedence_key,
        )
    )


def _candidate_rules(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths), lambda length: F.left(path, length))
    )

    def build_rule_pair(suffix: Column, prefix: Column) -> Column:
        host_and_path = suffix.alias("host"), prefix.alias("path")
        return F.array(
            *(
                F.struct(F.lit(verdict).alias("verdict"), *host_and_path)
                for verdict in (ALLOW, BLOCK)
            )
        )

    nested = F.transform(
        suffixes,
        lambda suffix: F.transform(
            prefixes, lambda prefix: build_rule_pair(suffix, prefix)
        ),
    )
    return F.flatten(F.flatten(nested))


def _rule_key(rule: Column) -> Column:
    return F.concat_ws(
        " ",
        rule["verdict"],
        F.length(rule["host"]).cast("string"),
        rule["host"],
        rule["path"],
    )


def _precedence_key(rule: Column) -> Column:
    name = F.concat(rule["host"], rule["path"])
    lengths = F.length(name).alias("length"), F.length(rule["host"]).alias(
        "host_length"
    )
    return F.struct(*lengths, rule["verdict"].alias("verdict"), name.alias("rule"))


def _lower_case(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
