"""Allow or block pages using host and path rules, without running Python on the executors.

Each URL is expanded into candidate expressions, each a host suffix followed by a path prefix. These are joined to the
rules on a SHA-256 prefix, and each match is verified against the full digest. Expressions are only generated for
shapes (host label count and path length) present in the rules, so the cost per URL does not grow with the rule count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.llm.expressions import null_to_empty
from ratelane.llm.frames import join_lookup, store

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the highest-precedence matching ``rule``, and its ``verdict``.

    ``rules`` has the columns host, path and verdict. A rule matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule takes precedence, then the longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Hosts, including ports, are compared after ASCII lowercasing with
    no other normalization; paths are compared exactly.

    A URL that is null, empty or missing ``://`` has an empty host and path; long URLs are not truncated. Rules with a
    null host or verdict are ignored, and a rule with no path matches every path. Rules are deduplicated. All rows and
    columns are preserved, except that the four output columns overwrite existing ones. Empty input returns no rows.
    """
    url = null_to_empty(url_col)
    host = _lower(F.regexp_extract(url, HOST_AND_PATH, 1))
    path = F.regexp_extract(url, HOST_AND_PATH, 2)
    parsed = pages.withColumns({"host": host, "path": path})
    rule_index = store(_build_rule_index(rules))

    url_hashes = _hash_url_expressions(
        parsed.select("host", "path").distinct(), rule_index
    )
    candidates = url_hashes.join(rule_index, F.col("short") == F.col("rule_short"))
    matches = candidates.filter(F.startswith("digest", "rule_digest"))
    best_matches = matches.groupBy(F.struct("host", "path").alias("key")).agg(
        F.max("precedence").alias("winner")
    )
    classified = join_lookup(
        parsed,
        F.struct("host", "path"),
        store(best_matches.select("key", "winner.rule", "winner.verdict")),
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _lower(host: Column | str) -> Column:
    return F.translate(host, UPPER_CASE, UPPER_CASE.lower())


def _hashes(host: Column, path: Column, col_prefix: str = "") -> list[Column]:
    """Return the SHA-256 prefix and full digest. The "#" separator is unambiguous as URL hosts cannot contain it."""
    digest = F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))
    return [
        F.substring(digest, 1, PREFIX_BYTES).alias(f"{col_prefix}short"),
        digest.alias(f"{col_prefix}digest"),
    ]


def _build_rule_index(rules: DataFrame) -> DataFrame:
    host, path = _lower("host"), null_to_empty("path")
    rule = F.concat(host, path).alias("rule")
    return (
        rules.dropna(subset=["host", "verdict"])
        .select(
            *_hashes(host, path, "rule_"),
            F.struct(
                _count_host_labels(host).alias("labels"),
                F.length(path).alias("path_length"),
            ).alias("shape"),
            F.struct(
                F.length(rule),
                F.length(host),
                F.col("verdict") == BLOCK,
                rule,
                "verdict",
            ).alias("precedence"),
        )
        .distinct()
    )


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _hash_url_expressions(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Hash each URL's expressions. The shape count is bounded by the rules' max label count times max path length."""
    host, path = F.col("host"), F.col("path")
    shapes = rule_index.agg(F.collect_set("shape")).scalar()
    candidates = urls.select(host, path, F.inline(shapes))
    candidates = candidates.filter(
        (F.col("labels") <= _count_host_labels(host))
        & (F.col("path_length") <= F.length(path))
    )
    host_suffix = F.call_function("substring_index", host, F.lit("."), -F.col("labels"))
    return candidates.select(
        host, path, *_hashes(host_suffix, F.left(path, F.col("path_length")))
    )
