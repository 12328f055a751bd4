"""URL allowlists and blocklists, matched on hashed expressions entirely in Spark SQL.

An *expression* is a host followed by a path, like `example.org/en/`. A URL is expanded into every
expression that could match a rule: each suffix of its host with each prefix of its path. These are
joined to the rules on a SHA-256 prefix, then verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.frames import enrich_from_lookup
from marginflow.llm.words import lower_ascii
from marginflow.operators.joins import lookup_small
from marginflow.sources.scratch import stage, working_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to block rules, then
    to the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    The host follows the first `://` and has A-Z lower-cased, and the path ends before any `?` or
    `#`. Both are empty for a URL that is null or has no `://`. A rule without a path matches all
    paths; one without a host or a valid verdict is ignored. Returns one row per input row.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError("default must be allow or block, and prefix_bytes 1 to 7")
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)

    with working_tables(pages.sparkSession):
        hashed_rules = stage(
            _hash_expressions(_build_rule_expressions(rules), prefix_bytes), "rules"
        )
        depths, lengths = hashed_rules.agg(
            F.collect_set("depth"), F.collect_set("path_length")
        ).first()
        depths, lengths = sorted(depths) or [1], sorted(lengths) or [0]

        # Truncate URLs to the longest rule host and path so each distinct key is evaluated once.
        join_keys = {
            "host_end": F.substring_index(host, ".", -depths[-1]),
            "path_start": F.substring(path, 1, lengths[-1]),
        }
        url_keys = pages.select(
            *(expr.alias(name) for name, expr in join_keys.items())
        ).distinct()
        hashed_urls = _hash_expressions(
            _expand_url_expressions(url_keys, depths, lengths), prefix_bytes
        )
        candidates = lookup_small(
            hashed_urls.select(
                *join_keys, "prefix", F.col("digest").alias("own_digest")
            ),
            hashed_rules,
            ["prefix"],
            "inner",
        )
        precedence = F.struct(
            F.length("expression"), F.col("verdict") == BLOCK, "depth"
        )
        verdicts = (
            candidates.filter("own_digest = digest")
            .groupBy(*join_keys)
            .agg(
                *(
                    F.max_by(name, precedence).alias(name)
                    for name in ("expression", "verdict")
                )
            )
        )
        verdicts = stage(verdicts, "verdicts", keep=True)

    def build_result(matched_rule: Column) -> Column:
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            matched_rule.expression.alias("rule"),
            F.coalesce(matched_rule.verdict, F.lit(default)).alias("verdict"),
        )

    return enrich_from_lookup(
        pages, verdicts, join_keys, build_result, likely_small=True
    )


def _build_rule_expressions(rules: DataFrame) -> DataFrame:
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.select(
        F.concat(lower_ascii(F.col("host")), path).alias("expression"),
        F.size(F.split("host", r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
        "verdict",
    ).distinct()


def _expand_url_expressions(
    url_keys: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode URL keys into expressions, using only the rules' host depths and path lengths."""
    hosts = F.array(*(F.substring_index("host_end", ".", -depth) for depth in depths))
    paths = F.transform(F.lit(lengths), lambda length: F.left("path_start", length))
    return (
        url_keys.withColumn("host", F.explode(F.array_distinct(hosts)))
        .withColumn("path", F.explode(F.array_distinct(paths)))
        .withColumn("expression", F.concat("host", "path"))
    )


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    digest = F.sha2("expression", 256)
    prefix = F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return expressions.withColumns({"digest": F.unhex(digest), "prefix": prefix})
