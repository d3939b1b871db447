"""Parsing and encoding of census records: 15 comma-separated fields, the last indicating income above 50K."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from prepmill.functions.buckets import bucketize, hash_bucket
from prepmill.functions.text import strip
from prepmill.sources.delimited import Field, integer_field, parse_lines

# Field names in file order, the numeric fields, and the age bucket edges.
FIELD_NAMES = """
    age workclass fnlwgt education education_num marital_status occupation relationship race gender capital_gain
    capital_loss hours_per_week native_country income_bracket
""".split()
NUMERIC_FIELDS = (
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
)
AGE_EDGES = (18, 25, 30, 35, 40, 45, 50, 55, 60, 65)
HASH_BUCKETS = 1000


def clean_census_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a comma (titles and blanks), and strip padding and the trailing period from the rest."""
    trimmed = replace(strip(col("line")), lit(", "), lit(","))
    return lines.where(col("line").contains(",")).withColumn(
        "line", regexp_replace(trimmed, r"\.\z", "")
    )


def parse_census_lines(cleaned: DataFrame) -> DataFrame:
    """Parse each cleaned `line` into its fields and an `error` column. Empty numeric fields become 0."""
    fields = [
        integer_field(name, "int", 0) if name in NUMERIC_FIELDS else Field(name)
        for name in FIELD_NAMES
    ]
    return parse_lines(cleaned, fields, ",")


def census_features(parsed: DataFrame) -> DataFrame:
    """Keep the valid rows, add the `label` and the income model's bucket features, and drop unused columns."""
    rows = parsed.where("error IS NULL").withColumns(
        {
            "label": col("income_bracket") == ">50K",
            "age_bucket": bucketize("age", AGE_EDGES),
        }
    )
    hashed_features = {
        "occupation_bucket": hash_bucket(HASH_BUCKETS, "occupation"),
        "pair_bucket": hash_bucket(HASH_BUCKETS, "education", "occupation"),
        "triple_bucket": hash_bucket(
            HASH_BUCKETS, "age_bucket", "education", "occupation"
        ),
    }
    return rows.withColumns(hashed_features).drop(
        "line", "error", "fnlwgt", "race", "gender", "native_country", "income_bracket"
    )
