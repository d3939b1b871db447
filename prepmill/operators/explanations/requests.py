"""Explanation requests: each is validated and routed like a prediction request, and its first row is explained."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    exists,
    forall,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from prepmill.functions.columns import named, numeric_columns
from prepmill.operators.explanations.masking import grid_segments, segment_weights
from prepmill.operators.explanations.rules import (
    CELL_KEYS,
    quartile_bins,
    rule_columns,
    find_shortest_rules,
)
from prepmill.operators.lookups import broadcast_if_small, join_lookup
from prepmill.operators.models.requests import RequestRouter
from prepmill.operators.models.stored import Model, probabilities
from prepmill.operators.quantiles import QUARTILES, weighted_quantiles
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.vision.images import ImageShape
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize

# Maps a row of feature values and its request id to an explanation, or to null if none could be computed.
Explainer = Callable[[Column, Column], Column]

_RESPONSE_COLUMNS = ["request_id", "model", "status", "reason", "prediction"]


def make_segment_explainer(
    model: Model, shape: ImageShape, patch_size: int = 2, top_k: int = 10
) -> Explainer:
    """Build an explainer that attributes an image's `top_k` class probabilities to square patches."""
    segments = grid_segments(shape, patch_size)
    return lambda row, key: segment_weights(
        row, key, lambda rows: probabilities(model.margins(rows)), segments, top_k
    )


def _mark_failed(responses: DataFrame, condition: Column, reason: str) -> DataFrame:
    failed = (col("status") == 200) & condition
    updates = {"status": lit(500), "reason": lit(reason), "prediction": lit(None)}
    return responses.withColumns(
        {
            name: when(failed, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _count_background_rows(
    background: DataFrame, layouts: Sequence[Sequence[str]]
) -> DataFrame:
    """Count each distinct feature vector (`row`) per feature list (`layout`), skipping vectors that contain nulls."""
    vectors = array(
        *(array(*(named(name).cast("double") for name in layout)) for layout in layouts)
    )
    exploded = background.select(
        posexplode(vectors.cast("array<array<double>>")).alias("layout", "row")
    )
    return materialize(
        exploded.where(~exists("row", isnull)).groupBy("layout", "row").count()
    )


def _compute_quartiles(background_counts: DataFrame) -> DataFrame:
    """Compute the per-feature `quartiles` for each `layout` that has background rows."""
    values = background_counts.select(
        "layout", "count", posexplode("row").alias("at", "value")
    )
    counts = values.groupBy("layout", "at", "value").agg(F.sum("count").alias("n"))
    quartiles = sort_array(collect_list(struct("at", "quantiles")))["quantiles"]
    return (
        weighted_quantiles(counts, ["layout", "at"], QUARTILES)
        .groupBy("layout")
        .agg(quartiles.alias("quartiles"))
    )


def _explain_by_rules(
    router: RequestRouter,
    requests: DataFrame,
    background: DataFrame,
    min_precision: float,
) -> DataFrame:
    models = router.signatures.join(
        requests.where("status = 200").select("model").distinct(), "model"
    )
    has_all_features = forall(
        "features", lambda name: name.isin(numeric_columns(background))
    )
    layouts = sorted(
        row.features
        for row in models.where(has_all_features)
        .select("features")
        .distinct()
        .collect()
    )
    background_counts = _count_background_rows(background, layouts)
    layout_table = local_table(
        requests.sparkSession, enumerate(layouts), "layout int, features array<string>"
    )
    models = models.select("model", "features").join(layout_table, "features")
    models = materialize(models.join(_compute_quartiles(background_counts), "layout"))

    bins = quartile_bins(col("row"), col("quartiles"))
    model_inputs = repartition_if_small(background_counts).join(
        broadcast_if_small(models), "layout"
    )
    scored = router.score(
        model_inputs.select(
            "model", "count", bins.alias("_bins"), array("row").alias("rows")
        )
    )
    background_cells = scored.where("status = 200").select(
        "model", "_bins", col("predictions")[0], "count", lit(False)
    )

    requests = _mark_failed(
        join_lookup(requests, models, ["model"]),
        isnull("quartiles"),
        "the model has no background rows",
    )
    requests = _mark_failed(
        requests, exists("row", isnull), "the first row has a null feature"
    )
    requests = requests.withColumns(
        {"_model": col("model"), "_bins": bins, "_class": col("prediction")}
    )
    cells = (
        requests.where("status = 200")
        .selectExpr(*CELL_KEYS, "0L AS count", "true AS asked")
        .union(background_cells)
    )
    cells = cells.groupBy(CELL_KEYS).agg(
        F.sum("count").alias("count"), bool_or("asked").alias("asked")
    )
    rules = find_shortest_rules(cells, {0, *map(len, layouts)}, min_precision)
    return join_lookup(requests, rules, CELL_KEYS).select(
        *_RESPONSE_COLUMNS, *rule_columns(col("features"))
    )


def explain_requests(
    router: RequestRouter,
    requests: DataFrame,
    background: DataFrame,
    explainers: Mapping[str, Explainer] | None = None,
    min_precision: float = 0.95,
) -> DataFrame:
    """Return each request's `status`, `reason`, `prediction` and shortest anchor rule over the background data.

    A model uses the background rows that have numeric values for all its features. The status is 500 if there are no
    such rows or the request's first row contains a null. Models listed in `explainers` get a JSON `explanation` from
    their explainer instead of a rule.
    """
    explainers = explainers or {}
    first_rows = router.validate(requests).withColumns(
        {"row": get("rows", 0), "rows": F.slice("rows", 1, 1)}
    )
    scored = materialize(
        router.score(first_rows).withColumn("prediction", get("predictions", 0))
    )
    rule_requests = scored.where(isnull("model") | ~col("model").isin(list(explainers)))
    results = [_explain_by_rules(router, rule_requests, background, min_precision)]
    for name, explain in explainers.items():
        explanation = to_json(
            explain(when(col("status") == 200, col("row")), col("request_id"))
        )
        responses = scored.where(col("model") == name).select(
            *_RESPONSE_COLUMNS, explanation.alias("explanation")
        )
        results.append(
            _mark_failed(responses, isnull("explanation"), "the explainer failed")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
