"""Detect credentials in text: a broad regex finds candidates and a random forest classifies them.

The forest is trained with Spark ML and compiled to a single SQL expression. Scanning is therefore
a projection of built-in functions, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.frames import bounded_sample, unique_column_name, with_struct_fields

MASK = "[SECRET]"

# Candidate credentials: a private key block, the password in a URL, any assigned value, and any
# long token that is not a plain word.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
    r"-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?<=:)[^\s:@/]{6,128}+(?=@[A-Za-z0-9])"
    r"""|(?<=[=:] ?["']?)[!-~&&[^"',;/=]][!-~&&[^"',;]]{5,}+"""
    r"|(?![A-Za-z][a-z]*+(?![\w+/-]))[A-Za-z0-9][\w+/.-]{14,}[\w+/-]={0,2}"
    r")"
)
# Documented prefixes of common credential formats.
KNOWN_FORMAT_PATTERN = (
    r"^(?:-----BEGIN |A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-"
    r"|AIza|eyJ)"
)
# Keywords that indicate a credential or a benign value, and directories that hold sample data.
SECRET_KEYWORDS = (
    "password|passwd|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
)
BENIGN_KEYWORDS = "commit|sha1|sha256|md5|checksum|digest|hash|etag|uuid|id|version|example|sample|dummy|fake"
SAMPLE_PATHS = "tests?|fixtures?|examples?|samples?|docs?|mocks?"
# Words commonly found in placeholders and identifiers.
DICTIONARY = tuple(
    "access account admin api application auth change client config connection data default dummy "
    "enter environ example factory false file get handler here hidden insert key manager name none "
    "null optional password placeholder private process redacted replace request required response "
    "sample secret server service session settings string test token true user value xxxx "
    "your".split()
)

_SECRET_PREFIX_PATTERN = (
    rf"""(?:(?:{SECRET_KEYWORDS})["']? ?[=:] ?["']?|bearer |://[^\s/]+:)$"""
)
_CONTEXT_CHARS = 48
# A candidate has at least six characters, so this many neighbours always fill the context window.
_NEIGHBOURS = _CONTEXT_CHARS // 6 + 1
_SUM_BLOCK = 256


@dataclass(frozen=True)
class SecretForest:
    """A trained forest as SQL over `features`, giving the fraction of trees that vote "secret"."""

    votes: str
    dictionary: tuple[str, ...]


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 200_000,
    dictionary: tuple[str, ...] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train on reviewed findings with `before`, `value`, `after`, `path` and an `is_secret` label.

    Uses a deterministic sample of at most `max_findings` rows. Duplicates count once, rows without
    a value or label are dropped, and other nulls become empty strings. With no training rows, the
    forest classifies every candidate as a secret.
    """
    text_cols = ["before", "value", "after", "path"]
    labelled = findings.filter("value <> '' AND is_secret IS NOT NULL").select(
        *text_cols, "is_secret"
    )
    train_df = bounded_sample(labelled.fillna(""), max_findings).select(
        array_to_vector(_extract_features(*map(F.col, text_cols), dictionary)).alias(
            "features"
        ),
        F.col("is_secret").cast("double").alias("label"),
    )
    train_df.persist()
    try:
        if train_df.isEmpty():
            return SecretForest("1D", dictionary)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=seed
        ).fit(train_df)
    finally:
        train_df.unpersist()
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretForest(f"({' + '.join(tree_exprs)}) / {num_trees}", dictionary)


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Add `n_candidates`, the `findings` classified as secrets, and the `redacted` text.

    Each finding has `start` and `end` offsets in code points and a `score` (the vote fraction), but
    never the secret itself. In `redacted`, findings are replaced by `MASK`. Null text has no
    candidates and stays null; a null path is treated as empty. Returns one row per input row.
    """
    return _scan(
        documents, forest, threshold, text_col, path_col, lambda result: result
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Replace the text with the `redacted` output of `scan_secrets`, keeping rows and columns."""

    def select_redacted_text(result: Column) -> Column:
        return F.struct(result.redacted.alias(text_col))

    return _scan(documents, forest, threshold, text_col, path_col, select_redacted_text)


def _scan(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float,
    text_col: str,
    path_col: str | None,
    select_output: Callable[[Column], Column],
) -> DataFrame:
    """Split each text into candidate values and the gaps between them, then score the values."""
    text = F.col(text_col)
    path = (
        F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    )
    temp_cols = [
        unique_column_name(documents, base)
        for base in ("values", "gaps", "features", "scores")
    ]
    values, gaps, _, scores = map(F.col, temp_cols)

    def rebuild_span(first: Column, last: Column) -> Column:
        """Rebuild the text from gap `first` through `last`; substring would rescan the prefix."""

        def concat_value_and_gap(i: Column) -> Column:
            return F.concat(F.when(i > first, values[i - 1]).otherwise(""), gaps[i])

        return F.array_join(
            F.transform(F.sequence(first, last), concat_value_and_gap), ""
        )

    def build_features(value: Column, i: Column) -> Column:
        first = F.greatest(i - _NEIGHBOURS, F.lit(0))
        last = F.least(i + 1 + _NEIGHBOURS, F.size(values))
        before = F.right(rebuild_span(first, i), F.lit(_CONTEXT_CHARS))
        after = F.left(rebuild_span(i + 1, last), F.lit(_CONTEXT_CHARS))
        return _extract_features(before, value, after, path, forest.dictionary)

    temp_exprs = (
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0),
        F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)),
        F.transform(values, build_features),
        F.expr(f"transform({temp_cols[2]}, features -> {forest.votes})"),
    )
    for name, expr in zip(temp_cols, temp_exprs):
        documents = documents.withColumn(name, expr)

    def build_finding(end: Column, i: Column) -> Column:
        start = end - F.length(values[i])
        return F.struct(
            start.alias("start"), end.alias("end"), scores[i].alias("score")
        )

    def mask_value(value: Column, i: Column) -> Column:
        return F.concat(
            F.when(scores[i] >= threshold, MASK).otherwise(value), gaps[i + 1]
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    ends = _running_sums(segment_lengths)
    redacted = F.concat(gaps[0], F.array_join(F.transform(values, mask_value), ""))
    result = F.struct(
        F.size(values).cast("long").alias("n_candidates"),
        F.filter(
            F.transform(ends, build_finding), lambda x: x.score >= threshold
        ).alias("findings"),
        F.coalesce(redacted, text).alias("redacted"),
    )
    return with_struct_fields(documents, select_output(result)).drop(*temp_cols)


def _extract_features(
    before: Column,
    value: Column,
    after: Column,
    path: Column,
    dictionary: tuple[str, ...],
) -> Column:
    """Build features from length, character transitions, dictionary coverage, path and context."""
    length, lowered = F.length(value), F.lower(value)

    def match_rate(pattern: str, text: Column = value) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    def contains_keyword(text: Column, keywords: str) -> Column:
        return F.lower(text).rlike(f"(?<![a-z])(?:{keywords})(?![a-z])")

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = (
        length,
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[aeiou][a-z&&[^aeiou]]", lowered),
        match_rate(r"(.)(?=\1)"),
        match_rate("[0-9]"),
        match_rate("[A-Z]"),
        match_rate("[./-]"),
        1 - F.length(F.regexp_replace(lowered, dictionary_pattern, "")) / length,
        value.rlike(KNOWN_FORMAT_PATTERN),
        contains_keyword(path, SAMPLE_PATHS),
        F.lower(before).rlike(_SECRET_PREFIX_PATTERN),
        contains_keyword(before, BENIGN_KEYWORDS),
        contains_keyword(after, BENIGN_KEYWORDS),
    )
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of a tree's `toDebugString` output to nested IF expressions."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return f"{line.split()[-1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"IF(features[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"


def _running_sums(numbers: Column) -> Column:
    """Compute an array's cumulative sums, in blocks because each append copies the array."""

    def append_sum(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + x)

    def sum_blocks(values: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block_sums = F.aggregate(
                F.slice(values, start, _SUM_BLOCK), empty_array, append_sum
            )
            offset = F.zeroifnull(F.try_element_at(acc, F.lit(-1)))
            return F.concat(acc, F.transform(block_sums, lambda total: offset + total))

        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SUM_BLOCK))
        return F.aggregate(block_starts, empty_array, append_block)

    empty_array = F.array().cast("array<long>")
    return F.transform(F.array(numbers), sum_blocks)[0]
