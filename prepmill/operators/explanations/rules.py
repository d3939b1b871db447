"""Anchor explanations: short rules over quartile-binned features.

A rule is a feature subset. It covers the rows that match the explained row's bins on all of those features. Its
`precision` is the fraction of covered rows with the same prediction, and its `coverage` is the fraction of all rows
covered. Rules are evaluated on *cells*, row counts grouped by model, bins and prediction, so the search cost depends
on the number of cells rather than the number of rows.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    zip_with,
)

from prepmill.functions.columns import all_not_null, literal, named
from prepmill.operators.lookups import join_lookup
from prepmill.operators.quantiles import QUARTILES, column_quantiles
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize

CELL_KEYS = ["_model", "_bins", "_class"]

_RULE_KEYS = ["_model", "subset", "rule_bins"]
# Consecutive rule sizes are batched into one pass until it has at least this many candidate rules.
_RULES_PER_PASS = 256


def quartile_bins(values: Column, quartiles: Column) -> Column:
    """Return the bin index of each array element: the number of its feature's quartiles strictly below it."""
    return zip_with(
        values,
        quartiles,
        lambda value, edges: F.size(F.filter(edges, lambda edge: edge < value)),
    )


def rule_columns(features: Column) -> list[Column]:
    """Expand the `_rule` struct into output columns, resolving feature indices to the names in `features`."""
    names = transform("_rule.subset", lambda i: features[i]).alias("rule_features")
    return [
        names,
        *(
            col(f"_rule.{name}")
            for name in ("rule_bins", "precision", "coverage", "anchored")
        ),
    ]


def _batch_feature_subsets(
    feature_counts: Collection[int],
) -> Iterator[list[tuple[int, Sequence[int]]]]:
    """Yield batches of (feature count, subset) pairs, smallest first. Subsets of the same size share a batch."""
    subsets = []
    for size in range(max(feature_counts) + 1):
        subsets += [
            (count, subset)
            for count in feature_counts
            for subset in combinations(range(count), size)
        ]
        if len(subsets) >= _RULES_PER_PASS or size == max(feature_counts):
            yield subsets
            subsets = []


def _find_best_rules(
    cells: DataFrame, pending: DataFrame, subsets: DataFrame, min_precision: float
) -> DataFrame:
    """Return the best `_rule` among `subsets` for each pending cell, or null if the cell needs a longer rule."""

    def with_rules(df: DataFrame) -> DataFrame:
        rules = df.join(broadcast(subsets), F.size("_bins") == col("width"))
        return rules.withColumn("rule_bins", expr("transform(subset, at -> _bins[at])"))

    support = (
        with_rules(cells)
        .groupBy(*_RULE_KEYS, "_class")
        .agg(F.sum("count").alias("agreeing"))
    )
    support = support.selectExpr(
        "*", f"sum(agreeing) OVER (PARTITION BY {', '.join(_RULE_KEYS)}) AS covered"
    )
    candidates = (
        with_rules(pending)
        .join(support, [*_RULE_KEYS, "_class"])
        .withColumns(
            {
                "precision": try_divide("agreeing", "covered"),
                "coverage": try_divide("covered", "total"),
            }
        )
    )
    candidates = candidates.withColumn(
        "anchored", coalesce(col("precision") >= min_precision, lit(False))
    )
    sort_key = expr(
        "if(anchored OR size(subset) = width, (size(subset), -covered, subset), NULL)"
    )
    rule = struct("subset", "rule_bins", "precision", "coverage", "anchored")
    return candidates.groupBy(*CELL_KEYS, "total").agg(
        min_by(rule, sort_key).alias("_rule")
    )


def find_shortest_rules(
    cells: DataFrame, feature_counts: Collection[int], min_precision: float
) -> DataFrame:
    """Find the `_rule` for each cell where `asked` is true. Cells must be distinct and have a `count`, possibly zero.

    Selects the shortest rule that meets `min_precision`, breaking ties by highest coverage, then by feature order. If
    none qualifies, the rule on all features is returned with `anchored` set to false. The search stops once every
    requested cell has a rule. `feature_counts` holds the number of features of each model.
    """
    cells = materialize(cells)
    totals = cells.groupBy("_model").agg(F.sum("count").alias("total"))
    pending = cells.where("asked").select(CELL_KEYS).join(totals, "_model")
    resolved = []
    for subsets in _batch_feature_subsets(feature_counts):
        subset_table = local_table(
            cells.sparkSession, subsets, "width int, subset array<int>"
        )
        best_rules = materialize(
            _find_best_rules(cells, pending, subset_table, min_precision)
        )
        resolved.append(best_rules.where("_rule IS NOT NULL").drop("total"))
        pending = best_rules.where("_rule IS NULL").drop("_rule")
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def explain_by_rules(
    df: DataFrame, features: Sequence[str], prediction: str, min_precision: float = 0.95
) -> DataFrame:
    """Add the shortest rule that anchors each row's prediction over the table. Rows with null features are dropped."""
    complete_rows = materialize(df.where(all_not_null(features)))
    quartiles = [
        edges or [0.0]
        for edges in column_quantiles(complete_rows, features, QUARTILES).values()
    ]
    bins = quartile_bins(
        array(*(named(name).cast("double") for name in features)),
        expr(literal(quartiles)),
    )
    binned = complete_rows.withColumns(
        {"_model": lit(0), "_bins": bins, "_class": named(prediction)}
    )
    rules = find_shortest_rules(
        binned.groupBy(CELL_KEYS).count().withColumn("asked", lit(True)),
        [len(features)],
        min_precision,
    )
    return join_lookup(binned, rules, CELL_KEYS).select(
        *map(named, df.columns), *rule_columns(expr(literal(features)))
    )
