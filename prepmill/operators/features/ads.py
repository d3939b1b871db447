"""Parsing and encoding of ad impressions: a click label, 13 integer features and 26 hashed categorical features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from prepmill.functions.buckets import bucketize_array
from prepmill.operators.models.sparse_linear import indicator_keys
from prepmill.operators.vocabulary import Vocabularies
from prepmill.sources.delimited import Field, integer_field, parse_lines

INTEGER_COLUMNS = [f"int_{number}" for number in range(1, 14)]
CATEGORICAL_COLUMNS = [f"category_{number}" for number in range(14, 40)]
ENCODED_LINE_SCHEMA = (
    "line_id bigint, valid boolean, ints array<bigint>, category_ids array<bigint>"
)

# The click model's bucket edges for integer features, and its feature crosses (1-based field numbers).
BUCKET_EDGES = [1.5**power - 0.51 for power in range(40)]
FEATURE_CROSSES = """
    27+31 33+37 27+29 4+6 19+36 19+22 19+33 6+9 10+5 19+35+36 30+36 30+11 20+30 19+22+28 27+31+39 1+8 11+5 11+7 25+2
    26+27+31 38+5 19+22+11 37+5 24+11 13+4 19+8 27+31+33 17+19+36 31+3 26+5 30+12 27+31+2 11+9 15+34 19+26+36 27+36
    30+5 23+37 13+3 31+6 26+8 30+33 27+36+37 1+6 17+30 20+23 27+31+35 26+1 26+27+36
""".split()
CROSS_BUCKETS = 1_000_000

_LABEL = Field("clicked", "int", "[01]")
_FEATURES = [
    *(integer_field(name, "bigint", -1) for name in INTEGER_COLUMNS),
    *map(Field, CATEGORICAL_COLUMNS),
]


def _columns_to_array(names: list[str]) -> Column:
    return expr(f"array({', '.join(names)})")


def parse_ad_lines(
    lines: DataFrame, labelled: bool = True, delimiter: str = "\t"
) -> DataFrame:
    """Parse each `line` into its fields and an `error` column. Empty integers become -1; empty categories are valid."""
    return parse_lines(
        lines, [_LABEL, *_FEATURES] if labelled else _FEATURES, delimiter
    )


def learn_ad_vocabularies(
    parsed: DataFrame, min_count: int = 15, path: str | None = None
) -> Vocabularies:
    """Build one vocabulary per categorical column from the valid lines."""
    valid = parsed.where("error IS NULL")
    return Vocabularies.learn(
        valid.select(
            posexplode(_columns_to_array(CATEGORICAL_COLUMNS)).alias("field", "value")
        ),
        min_count,
        path,
    )


def encode_ads(parsed: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Replace the raw line and feature columns with the `ints` and `category_ids` arrays."""
    rows = parsed.withColumns(
        {
            "ints": _columns_to_array(INTEGER_COLUMNS),
            "_categories": _columns_to_array(CATEGORICAL_COLUMNS),
        }
    )
    rows = rows.drop("line", *INTEGER_COLUMNS, *CATEGORICAL_COLUMNS)
    return vocabularies.encode_by_position(
        rows, col("_categories"), "category_ids"
    ).drop("_categories")


def encode_unlabelled_lines(
    lines: DataFrame, vocabularies: Vocabularies, delimiter: str = "\t"
) -> DataFrame:
    """Parse and encode unlabelled lines, adding a `valid` flag. Invalid lines get null `ints` and `category_ids`."""
    return encode_ads(parse_ad_lines(lines, False, delimiter), vocabularies).selectExpr(
        "line_id",
        "error IS NULL AS valid",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in ("ints", "category_ids")
        ),
    )


def with_click_features(encoded: DataFrame) -> DataFrame:
    """Add `keys`: indicator features for the bucketized integers, the category ids and their hashed crosses."""
    fields = [f"get(_buckets, {i})" for i in range(len(INTEGER_COLUMNS))]
    fields += [f"get(category_ids, {i})" for i in range(len(CATEGORICAL_COLUMNS))]
    cross_args = (
        ", ".join(fields[int(number) - 1] for number in cross.split("+"))
        for cross in FEATURE_CROSSES
    )
    feature_exprs = [
        *fields,
        *(f"pmod(xxhash64({args}), {CROSS_BUCKETS})" for args in cross_args),
    ]
    bucketed = encoded.withColumn("_buckets", bucketize_array("ints", BUCKET_EDGES))
    return bucketed.withColumn("keys", indicator_keys(feature_exprs)).drop("_buckets")
