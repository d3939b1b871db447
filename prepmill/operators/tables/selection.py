"""Feature selection: score candidate columns against a label and keep the top N."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from prepmill.functions.columns import all_not_null, named, quote, string_columns
from prepmill.functions.draws import random_below
from prepmill.operators.frequencies import column_name, value_frequencies
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import rank_within_groups
from prepmill.operators.tables.correlation import pearson_sql
from prepmill.operators.vocabulary import Vocabularies
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize

# P-values below this floor are too close to zero to compare reliably; the test statistic breaks the tie.
_MIN_P_VALUE = 1e-12
_FOLDS = 5


@dataclass(frozen=True)
class FeatureSelection:
    """A feature selection fitted on training data.

    `report` holds each candidate's score; `transform` drops the unselected columns from any DataFrame.
    """

    report: DataFrame
    dropped: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


def _select_top_features(
    df: DataFrame,
    scores: dict[str, tuple],
    score_schema: str,
    n: int,
    sort_key: Callable[[str], tuple],
) -> FeatureSelection:
    """Select the first `n` candidates sorted by `sort_key`, breaking ties by input order."""
    selected = sorted(scores, key=sort_key)[:n]
    report_rows = [(name, *score, name in selected) for name, score in scores.items()]
    report = local_table(
        df.sparkSession,
        report_rows,
        f"column_name string, {score_schema}, selected boolean",
    )
    return FeatureSelection(report, [name for name in scores if name not in selected])


def select_by_chi_square(
    df: DataFrame, candidates: Sequence[str], label: str, n: int
) -> FeatureSelection:
    """Select the `n` features with the smallest p-values in Pearson's chi-square test of independence.

    Each distinct value, including null, is treated as a category.
    """
    labeled_df = df.where(named(label).isNotNull()).withColumn("_label", named(label))
    label_counts = labeled_df.groupBy("_label").agg(count("*").alias("label_size"))
    contingency_df = join_lookup(
        value_frequencies(labeled_df, candidates, ["_label"]), label_counts, ["_label"]
    )
    # The statistic is N * (sum of O^2 / (row total * column total) - 1), so empty cells can be omitted.
    category_stats = contingency_df.groupBy("column_no", "value").agg(
        expr("sum(n) AS size"),
        expr("sum(n / label_size * n) / sum(n) AS share"),
        expr("sum(n / label_size) AS labels"),
    )
    test_stats = category_stats.groupBy(column_name(candidates)).agg(
        expr("greatest(sum(size) * (sum(share) - 1), 0) AS statistic"),
        expr("int((count(*) - 1) * (round(sum(labels)) - 1)) AS degrees"),
    )
    p_value_sql = "reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', degrees / 2, statistic / 2)"
    results = (
        test_stats.where("degrees > 0")
        .selectExpr("*", f"double({p_value_sql}) AS p")
        .collect()
    )
    scores = dict.fromkeys(candidates, (0.0, 0)) | {
        row.column_name: (row.statistic, row.degrees) for row in results
    }
    p_values = {row.column_name: max(row.p, _MIN_P_VALUE) for row in results}
    return _select_top_features(
        df,
        scores,
        "statistic double, degrees int",
        n,
        lambda c: (p_values.get(c, 1.0), -scores[c][0]),
    )


def _text_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate `_y` with each string value's rank in code point order, using per-value sums to avoid a join."""
    label_mean = rows.agg(expr("if(min(_y) = max(_y), min(_y), avg(_y))")).collect()[0][
        0
    ]
    centred_df = rows.withColumn("_y", col("_y") - lit(label_mean))
    value_sums = value_frequencies(
        centred_df, columns, [], expr("sum(_y) AS y"), expr("sum(_y * _y) AS yy")
    )
    ranked_df = rank_within_groups(
        value_sums, ["column_no"], ["is_null", "value"]
    ).selectExpr("*", "double(position) AS x")
    x_sum_sq_dev_sql = "sum(n * x * x) - pow(sum(n * x), 2) / sum(n)"
    return ranked_df.groupBy(column_name(columns)).agg(
        expr(f"try_divide(sum(x * y), sqrt(({x_sum_sq_dev_sql}) * sum(yy)))")
    )


def _number_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_sql = ", ".join(f"double({quote(name)})" for name in columns)
    unpivoted_df = rows.selectExpr(
        "_y", f"posexplode(array({values_sql})) AS (column_no, x)"
    )
    return (
        unpivoted_df.groupBy("column_no")
        .agg(expr(f"{pearson_sql('x', '_y')} AS r"))
        .select(column_name(columns), "r")
    )


def select_by_correlation(
    df: DataFrame, candidates: Sequence[str], label: str, n: int
) -> FeatureSelection:
    """Select the `n` features with the largest absolute Pearson correlation with a numeric label.

    Undefined correlations rank last. String columns are ordinal-encoded in code point order, nulls last. A null in a
    numeric column excludes the row from that column's correlation only.
    """
    labeled_df = df.where(named(label).isNotNull()).withColumn(
        "_y", named(label).cast("double")
    )
    string_cols = [name for name in string_columns(df) if name in candidates]
    numeric_cols = [name for name in candidates if name not in string_cols]
    correlations = dict.fromkeys(candidates)
    for correlate, columns in (
        (_text_correlations, string_cols),
        (_number_correlations, numeric_cols),
    ):
        if columns:
            correlations |= dict(correlate(labeled_df, columns).collect())
    scores = {name: (value,) for name, value in correlations.items()}
    return _select_top_features(
        df,
        scores,
        "correlation double",
        n,
        lambda c: (correlations[c] is None, -round(abs(correlations[c] or 0), 12)),
    )


def _with_category_ids(
    rows: DataFrame, string_cols: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Add an `_ids` array with the frequency rank of each string column's value.

    Return the encoded DataFrame and the cardinality of each column.
    """
    null_safe_values = (
        coalesce(concat(lit("="), named(name)), lit("")) for name in string_cols
    )
    values = array(*null_safe_values).cast("array<string>")
    vocabularies = Vocabularies.learn(
        rows.select(posexplode(values).alias("field", "value"))
    )
    cardinalities = dict(vocabularies.entries.groupBy("field").count().collect())
    return vocabularies.encode_by_position(rows, values, "_ids"), [
        cardinalities.get(str(i), 0) for i in range(len(string_cols))
    ]


def _target_encode(rows: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    """Target-encode `columns` so that categories with similar `label` distributions get similar values.

    A category is encoded as the ID of its most overrepresented label, plus the difference between that label's
    proportion in the category and overall. Encodings are computed out-of-fold, defaulting to -1 if the category is
    absent from the other folds. This prevents target leakage, which would make any unique ID column look like a
    perfect predictor.
    """
    fold = random_below(_FOLDS, seed, "category fold", monotonically_increasing_id())
    rows = materialize(rows.withColumn("fold", fold.cast("int")))
    label_stats = Vocabularies.learn(
        rows.selectExpr("'label' AS field", "label AS value")
    ).entries
    label_stats = label_stats.selectExpr(
        "value AS label", "id AS label_no", f"n / {rows.count()} AS overall"
    )
    other_folds = expr(f"explode(array_remove(sequence(0, {_FOLDS - 1}), fold))")
    encoded_df = rows
    for column in columns:
        join_keys = [column, "fold"]
        counts = (
            rows.groupBy(*join_keys, "label").count().withColumn("fold", other_folds)
        )
        counts = counts.groupBy(*join_keys, "label").agg(F.sum("count").alias("n"))
        label_proportion = col("n") / F.sum("n").over(Window.partitionBy(*join_keys))
        category_stats = join_lookup(counts, label_stats, ["label"]).withColumn(
            "excess", label_proportion - col("overall")
        )
        encodings = category_stats.groupBy(*join_keys).agg(
            expr("max_by(label_no + excess, struct(excess, label_no)) AS place")
        )
        encoded_df = join_lookup(
            encoded_df, materialize(encodings), join_keys, key_source=rows
        )
        encoded_df = encoded_df.withColumn(column, coalesce("place", lit(-1.0))).drop(
            "place"
        )
    return materialize(encoded_df.drop("fold"))


def select_by_forest(
    df: DataFrame,
    candidates: Sequence[str],
    label: str,
    n: int,
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 0,
) -> FeatureSelection:
    """Select the top `n` features by random forest feature importance.

    String columns are treated as categorical, with null as its own category. The forest distinguishes at most
    `max_bins` values per feature, so higher-cardinality columns are target-encoded and binned as continuous features.
    Each bin then groups categories with similar label distributions.
    """
    string_cols = [name for name in string_columns(df) if name in candidates]
    numeric_cols = [name for name in candidates if name not in string_cols]
    train_df, cardinalities = _with_category_ids(
        df.where(all_not_null([label, *numeric_cols])), string_cols
    )
    train_df = train_df.select(
        named(label).cast("string").alias("label"),
        *(col("_ids")[i].alias(f"text{i}") for i in range(len(string_cols))),
        *(
            named(name).cast("double").alias(f"number{i}")
            for i, name in enumerate(numeric_cols)
        ),
    )
    feature_cols = train_df.columns[1:]
    if high_cardinality_cols := [
        name
        for name, cardinality in zip(feature_cols, cardinalities)
        if cardinality > max_bins
    ]:
        train_df = _target_encode(train_df, high_cardinality_cols, seed)
    indexed_cols = {
        name: f"{name}_index"
        for name in ["label", *feature_cols[: len(string_cols)]]
        if name not in high_cardinality_cols
    }
    indexer = StringIndexer(
        inputCols=list(indexed_cols),
        outputCols=list(indexed_cols.values()),
        stringOrderType="alphabetAsc",
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    forest.setLabelCol(indexed_cols["label"])
    assembler = VectorAssembler(
        inputCols=[indexed_cols.get(name, name) for name in feature_cols],
        outputCol="features",
    )
    importances = (
        Pipeline(stages=[indexer, assembler, forest])
        .fit(train_df)
        .stages[-1]
        .featureImportances.toArray()
    )
    # A forest with no splits has all-zero importances, so fall back to uniform importances.
    importance_by_col = dict(
        zip(
            string_cols + numeric_cols,
            importances if importances.any() else importances + 1 / len(candidates),
        )
    )
    scores = {name: (float(importance_by_col[name]),) for name in candidates}
    return _select_top_features(
        df, scores, "importance double", n, lambda c: (-importance_by_col[c],)
    )
