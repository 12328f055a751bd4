"""Synthetic labelled findings to bootstrap training until reviewed findings are available.

All values are generated from hashes of the row number. None is a real credential.
"""

from collections.abc import Sequence
from itertools import count
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.secret_scan import DICTIONARY

# Context preceding a value: a secret indicator, a benign label, or prose.
SECRET_PREFIXES = (
    "password=",
    "PASSWORD=",
    "db_passwd: ",
    'token = "',
    "api_key='",
    '"client_secret": "',
    "Authorization: Bearer ",
    "postgres://app:",
)
BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    "request id ",
    "version = ",
    "colour: ",
    "name=",
    "as follows: ",
)
PROSE_PREFIXES = ("", "and then ", "we saw that ", "see also\n")
SUFFIXES = ("", '"', " and so on", "\nnext line", " for example")
PATHS = ("", "web", "src/settings.py", "deploy/.env", "docs/setup.md")
SAMPLE_PATHS = ("tests/fixtures/users.json", "examples/demo.py")
SYLLABLES = (
    "an ar ble con de en er es in ing la ment nd ou que re sch st th tion".split()
)

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 200, seed: int = 0
) -> DataFrame:
    """Generate labelled secrets and false positives from templates for `train_secret_forest`."""
    salt_counter = count()

    def random_int(upper_bound: int, *salt_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(f"{seed}/{next(salt_counter)}"), *salt_cols),
            upper_bound,
        ).cast("int")

    def random_choice(options: Sequence[str], *salt_cols: Column) -> Column:
        return F.split(F.lit("\0".join(options)), "\0")[
            random_int(len(options), *salt_cols)
        ]

    def random_string(
        options: Sequence[str], min_items: int, max_items: int, sep: str = ""
    ) -> Column:
        positions = F.sequence(
            F.lit(1), min_items + random_int(max_items - min_items + 1)
        )
        return F.array_join(
            F.transform(positions, lambda pos: random_choice(options, pos)), sep
        )

    def maybe_upper(value: Column) -> Column:
        return F.when(random_int(3) == 0, F.upper(value)).otherwise(value)

    all_prefixes = SECRET_PREFIXES + BENIGN_PREFIXES + PROSE_PREFIXES * 3
    non_secret_prefixes = BENIGN_PREFIXES + PROSE_PREFIXES * 2
    vendor_prefix = random_choice(
        ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "eyJ")
    )
    pem_key = F.format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
        random_string(_ALPHANUMERIC, 64, 400),
    )
    uuid = F.concat_ws(
        "-", *(random_string(_HEX, size, size) for size in (8, 4, 4, 4, 12))
    )
    title = F.initcap(random_string(DICTIONARY, 3, 6, " "))
    identifier = F.replace(title, F.lit(" "), random_choice(("", ".", "/")))
    hostname = F.concat(random_string(SYLLABLES, 2, 5), random_string(digits, 1, 2))
    url = F.concat(hostname, random_choice((".example.com", "/index.html")))
    templates = (
        (
            True,
            all_prefixes,
            F.concat(F.lit("AKIA"), random_string(ascii_uppercase + digits, 16, 16)),
            PATHS,
        ),
        (
            True,
            all_prefixes,
            F.concat(F.lit("AKIA"), random_string(ascii_uppercase + "234567", 16, 16)),
            PATHS,
        ),
        (
            True,
            all_prefixes,
            F.concat(vendor_prefix, random_string(_ALPHANUMERIC, 20, 60)),
            PATHS + SAMPLE_PATHS,
        ),
        (True, all_prefixes, pem_key, PATHS + SAMPLE_PATHS),
        (True, SECRET_PREFIXES, maybe_upper(random_string(_HEX, 10, 31)), PATHS),
        (
            True,
            SECRET_PREFIXES,
            maybe_upper(random_string(_HEX, 32, 64)),
            PATHS + SAMPLE_PATHS,
        ),
        (
            True,
            SECRET_PREFIXES,
            random_string(_ALPHANUMERIC + "!#$%&*_-", 8, 40),
            PATHS + SAMPLE_PATHS,
        ),
        (
            True,
            SECRET_PREFIXES,
            F.concat(random_string(SYLLABLES, 2, 4), random_string(digits, 2, 4)),
            PATHS,
        ),
        (
            False,
            SECRET_PREFIXES,
            F.concat(random_string(SYLLABLES, 2, 4), random_string(digits, 2, 4)),
            SAMPLE_PATHS,
        ),
        (
            False,
            SECRET_PREFIXES,
            maybe_upper(random_string(DICTIONARY, 1, 4, "_")),
            PATHS + SAMPLE_PATHS,
        ),
        (
            False,
            SECRET_PREFIXES,
            F.format_string("${%s}", maybe_upper(random_string(DICTIONARY, 1, 3, "_"))),
            PATHS,
        ),
        (
            False,
            SECRET_PREFIXES,
            F.repeat(random_choice("xX*0"), 6 + random_int(30)),
            PATHS + SAMPLE_PATHS,
        ),
        (False, all_prefixes, identifier, PATHS + SAMPLE_PATHS),
        (
            False,
            non_secret_prefixes,
            maybe_upper(random_string(_HEX, 16, 64)),
            PATHS + SAMPLE_PATHS,
        ),
        (False, non_secret_prefixes, maybe_upper(uuid), PATHS),
        (False, non_secret_prefixes, random_string(digits, 6, 24), PATHS),
        (False, non_secret_prefixes, F.upper(random_string(SYLLABLES, 6, 12)), PATHS),
        (
            False,
            non_secret_prefixes,
            maybe_upper(random_string(SYLLABLES + ["-"], 3, 12)),
            PATHS,
        ),
        (False, non_secret_prefixes, maybe_upper(url), PATHS),
        (
            False,
            BENIGN_PREFIXES,
            random_string(ascii_lowercase + _ALPHANUMERIC, 8, 44),
            PATHS,
        ),
    )

    def build_finding(
        is_secret: bool, prefixes: Sequence[str], value: Column, paths: Sequence[str]
    ) -> Column:
        return F.struct(
            random_choice(prefixes).alias("before"),
            value.alias("value"),
            random_choice(paths).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )

    ids_df = spark.range(rows_per_template, numPartitions=1)
    findings_df = ids_df.select(
        "id", F.inline(F.array(*(build_finding(*template) for template in templates)))
    )
    return findings_df.withColumn(
        "after", random_choice(SUFFIXES, F.col("value"))
    ).drop("id")
