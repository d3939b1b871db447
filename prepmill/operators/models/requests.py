"""Validation, routing and scoring for a table of JSON prediction requests.

A body provides rows either as `instances` (lists of one number per feature) or as `inputs` (objects that map feature
names to equal-length lists). Parsing and validation run in the JVM; only the parsed numbers are sent to Python.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    flatten,
    floor,
    forall,
    get,
    is_variant_null,
    isnull,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    pmod,
    posexplode_outer,
    size,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from prepmill.functions.arrays import let
from prepmill.functions.columns import evaluate_once
from prepmill.functions.json_values import (
    as_integer,
    as_list,
    as_number,
    as_object,
    as_text,
)
from prepmill.kernels.lists import list_lengths, to_lists, to_matrix
from prepmill.operators.lookups import join_lookup, replicate
from prepmill.operators.models.stored import (
    Model,
    ModelRepository,
    try_call,
    load_entry,
)
from prepmill.operators.sizing import fits_broadcast
from prepmill.sources.json_lines import LONG_STRINGS, restore_long_string, with_json
from prepmill.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]
ModelLoader = Callable[[Mapping[str, Any]], Model]

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, model string, body string"
)
RESPONSE_SCHEMA = "request_id bigint, model string, status int, model_version string, reason string, predictions array<string>"
# The body key that each kind of model reads its rows from.
BODY_KEYS = {"linear": "instances", "trees": "inputs"}
# Type names that a request may declare. The misspelled "datatime64" is accepted because existing clients send it.
_INTEGER_TYPE = "int64"
_FLOAT_TYPE = "float64"
_TEXT_TYPES = ("text", "datetime64", "datatime64")
_REQUESTS_PER_TASK = 20_000


def _parse_body(requests: DataFrame) -> DataFrame:
    """Parse `body` into a map of its top-level fields, or null if it is not a JSON object."""
    return (
        with_json(requests, "body", "_json")
        .withColumn("body", evaluate_once(as_object(col("_json"))))
        .drop("_json")
    )


def _null_if_any_null(values: Column) -> Column:
    return let(
        values,
        lambda array: when(forall(array, lambda value: value.isNotNull()), array),
    )


def _parse_instances(instances: Column, features: Column) -> Column:
    """Parse `instances` into feature rows. Return null unless each is a list of one number per feature."""

    def parse_row(instance: Column) -> Column:
        numbers = _null_if_any_null(transform(as_list(instance), as_number))
        return let(numbers, lambda values: when(size(values) == size(features), values))

    return _null_if_any_null(transform(instances, parse_row))


def _parse_inputs(inputs: Column, features: Column, strict: bool) -> Column:
    """Parse columnar `inputs` into feature rows.

    Return null unless the feature keys (all keys if `strict`) hold numeric lists of equal length.
    """

    def columns_to_rows(columns: Column) -> Column:
        column_values = map_values(columns)
        n_rows = coalesce(array_size(get(column_values, 0)), lit(0))

        def is_valid_column(cells: Column) -> Column:
            is_numeric = forall(
                cells, lambda cell: is_variant_null(cell) | as_number(cell).isNotNull()
            )
            return (array_size(cells) == n_rows) & is_numeric

        def transpose(feature_columns: Column) -> Column:
            return transform(
                array_repeat(lit(0), n_rows),
                lambda _, i: transform(
                    feature_columns, lambda cells: cells[i].try_cast("double")
                ),
            )

        return when(
            forall(column_values, is_valid_column),
            let(transform(features, lambda name: columns[name]), transpose),
        )

    def parse_entry(entry: Column) -> Column:
        columns = as_object(entry)
        if not strict:
            columns = map_filter(
                columns, lambda name, _: array_contains(features, name)
            )
        return let(
            transform_values(columns, lambda _, cells: as_list(cells)), columns_to_rows
        )

    return flatten(transform(inputs, parse_entry))


def _build_responses(requests: pa.RecordBatch, **overrides: pa.Array) -> pa.RecordBatch:
    """Build responses by dropping `rows`, adding null `predictions` and applying the column `overrides`."""
    columns = {name: requests[name] for name in requests.schema.names if name != "rows"}
    return pa.record_batch(
        columns
        | {"predictions": pa.nulls(len(requests), pa.list_(pa.string()))}
        | overrides
    )


def _build_error_responses(requests: pa.RecordBatch, reason: str) -> pa.RecordBatch:
    values = {
        "status": pa.scalar(500, pa.int32()),
        "reason": reason,
        "model_version": pa.scalar(None, pa.string()),
    }
    return _build_responses(
        requests,
        **{name: pa.repeat(value, len(requests)) for name, value in values.items()},
    )


def _predict(requests: pa.RecordBatch, model: Model) -> list[pa.RecordBatch]:
    """Score the requests as one batch. If the model raises, bisect the batch to isolate the failing requests."""

    def classify() -> pa.Array:
        class_indices = model.margins(
            to_matrix(requests["rows"].flatten(), len(model.features))
        ).argmax(axis=1)
        return to_lists(
            pa.array(model.classes, pa.string()).take(class_indices),
            list_lengths(requests["rows"]),
        )

    predictions = try_call(classify)
    if not isinstance(predictions, Exception):
        return [_build_responses(requests, predictions=predictions)]
    if midpoint := len(requests) // 2:
        return _predict(requests[:midpoint], model) + _predict(
            requests[midpoint:], model
        )
    return [_build_error_responses(requests, f"the model failed: {predictions!r}")]


def _predict_batch(
    batch: pa.RecordBatch, load_model: Callable[[str], Model | Exception]
) -> Iterator[pa.RecordBatch]:
    """Yield responses for a batch of validated requests, which may target multiple models."""
    yield _build_responses(batch.filter(batch["rows"].is_null()))
    valid_requests = batch.filter(batch["rows"].is_valid())
    for name in valid_requests["model"].unique().to_pylist():
        model_requests = valid_requests.filter(pc.equal(valid_requests["model"], name))
        model = load_model(name)
        if isinstance(model, Exception):
            yield _build_error_responses(
                model_requests, f"the model could not be loaded: {model!r}"
            )
        else:
            yield from _predict(model_requests, model)


class RequestRouter:
    """Routes requests (`request_id`, `model`, `body`) to repository models and scores them, like a model server.

    A successful response has `status` 200 and `predictions`. An error response has a `reason` and status 404 for an
    unknown model, 400 for a malformed body, or 500 if the rows do not match the model or the model or loader raises.

    `loader` builds a model from its repository row, once per task. The `before` hooks transform the requests and the
    `after` hooks transform the responses. Keys that a model does not read are ignored, but with `strict_inputs`,
    unused keys in `inputs` must still hold valid columns.
    """

    def __init__(
        self,
        repository: ModelRepository,
        loader: ModelLoader = load_entry,
        before: Sequence[Transform] = (),
        after: Sequence[Transform] = (),
        body_keys: Mapping[str, str] = BODY_KEYS,
        strict_inputs: bool = False,
    ):
        self._loader = loader
        self._before = before
        self._after = after
        self._strict_inputs = strict_inputs
        self._models = repository.table.where(col("kind").isin(list(body_keys)))
        body_key = create_map(
            *(lit(text) for pair in body_keys.items() for text in pair)
        )[col("kind")]
        self.signatures = self._models.select(
            col("name").alias("model"), "version", "features", body_key.alias("key")
        )
        self._shared = None
        if fits_broadcast(self._models):
            self._shared = self._models.sparkSession.sparkContext.broadcast(
                self._models.toArrow()
            )

    def answer(self, requests: DataFrame) -> DataFrame:
        responses = self.score(self.validate(requests))
        for hook in self._after:
            responses = hook(responses)
        return responses

    def validate(self, requests: DataFrame) -> DataFrame:
        """Validate requests and return partial responses, with feature `rows` instead of predictions for valid ones."""
        for hook in self._before:
            requests = hook(requests)
        requests = requests.select("request_id", "model", "body")
        routed_df = join_lookup(
            requests, self.signatures, ["model"], small=True if self._shared else None
        )
        body, features = col("body"), col("features")
        rows = when(
            col("key") == "instances",
            _parse_instances(as_list(body["instances"]), features),
        )
        rows = rows.when(
            col("key") == "inputs",
            _parse_inputs(as_list(body["inputs"]), features, self._strict_inputs),
        )
        is_not_list = [
            map_contains_key(body, key) & as_list(body[key]).isNull()
            for key in ("instances", "inputs")
        ]
        failure_rules = (
            (isnull("key"), 404, "no such model"),
            (body.isNull(), 400, "the body is not a JSON object"),
            (
                is_not_list[0] | is_not_list[1],
                400,
                "instances and inputs must be lists",
            ),
            (isnull("rows"), 500, "the body has no rows in the model's layout"),
            (size("rows") == 0, 500, "the body has no rows"),
        )
        failure_exprs = (
            when(
                condition,
                struct(lit(status).alias("status"), lit(reason).alias("reason")),
            )
            for condition, status, reason in failure_rules
        )
        validated_df = (
            _parse_body(routed_df)
            .withColumn("rows", evaluate_once(rows))
            .withColumn("failure", coalesce(*failure_exprs))
        )
        return validated_df.selectExpr(
            "request_id",
            "model",
            "nvl(failure.status, 200) AS status",
            "if(failure IS NULL, version, NULL) AS model_version",
            "failure.reason",
            "if(failure IS NULL, rows, NULL) AS rows",
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace non-null `rows` with `predictions` from the requested `model`, or set status 500 on failure."""
        defaults = {"status": lit(200)} | dict.fromkeys(
            ["model_version", "reason"], lit(None).cast("string")
        )
        df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        schema = (
            df.drop("rows")
            .schema.toNullable()
            .add(StructType.fromDDL(RESPONSE_SCHEMA)["predictions"])
        )
        return (
            self._score_by_model(df, schema)
            if self._shared is None
            else self._score_in_place(df, schema)
        )

    def _score_in_place(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Score with the broadcast repository, which avoids shuffling requests and any skew from hot models."""
        broadcast_models = self._shared
        loader = self._loader

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            @cache
            def load_model(name: str) -> Model | Exception:
                (entry,) = broadcast_models.value.filter(
                    pc.equal(broadcast_models.value["name"], name)
                )[:1].to_pylist()
                return try_call(partial(loader, entry))

            for batch in batches:
                yield from _predict_batch(batch, load_model)

        return df.mapInArrow(score_partition, schema)

    def _score_by_model(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Cogroup requests with their model on a salted key to bound group size, replicating the model per salt."""
        df, loader = materialize(df), self._loader
        valid_df = df.where("rows IS NOT NULL")
        salt_counts_df = materialize(
            valid_df.groupBy("model").agg(
                ceil(count("*") / _REQUESTS_PER_TASK).alias("_parts")
            )
        )
        salt = pmod(xxhash64(*df.columns), col("_parts"))
        salted_df = join_lookup(valid_df, salt_counts_df, ["model"]).withColumn(
            "_part", salt
        )
        replicas_df = replicate(
            self._models.join(salt_counts_df.toDF("name", "_parts"), "name"),
            col("_parts"),
            "_part",
        )

        def score_group(group: pa.Table, entries: pa.Table) -> pa.Table:
            model = try_call(partial(loader, entries.to_pylist()[0]))
            requests = group.drop_columns(["_parts", "_part"])
            batch = pa.record_batch(
                {
                    name: requests[name].combine_chunks()
                    for name in requests.column_names
                }
            )
            return pa.Table.from_batches(_predict_batch(batch, lambda _: model))

        cogrouped = salted_df.groupBy("model", "_part").cogroup(
            replicas_df.groupBy("name", "_part")
        )
        invalid_df = df.where("rows IS NULL").drop("rows")
        return cogrouped.applyInArrow(score_group, schema).unionByName(
            invalid_df, allowMissingColumns=True
        )


def parse_typed_cells(requests: DataFrame) -> DataFrame:
    """Explode requests that declare column names (`labels`) and `types` into one row per cell.

    Each cell has a `name` and a `number_value` or `text_value`. A request that fails any validation produces a
    single row with `valid` set to false and row and column numbers of -1.
    """
    body = col("body")
    labels = col("labels")
    types = col("types")
    cell = col("grid")

    def parse_cell(value: Column, dtype: Column) -> Column:
        number = when(dtype == _INTEGER_TYPE, as_integer(value)).when(
            dtype == _FLOAT_TYPE, as_number(value)
        )
        parsed = struct(
            number.alias("number"),
            when(dtype.isin(*_TEXT_TYPES), as_text(value)).alias("text"),
        )
        is_allowed_null = is_variant_null(value) & dtype.isin(_FLOAT_TYPE, *_TEXT_TYPES)
        return let(
            parsed,
            lambda x: when(
                x["number"].isNotNull() | x["text"].isNotNull() | is_allowed_null, x
            ),
        )

    typed_df = _parse_body(requests).where(map_contains_key(body, "labels"))
    for key in ("labels", "types"):
        typed_df = typed_df.withColumn(
            key,
            evaluate_once(_null_if_any_null(transform(as_list(body[key]), as_text))),
        )
    rows = transform(
        as_list(body["instances"]),
        lambda row: _null_if_any_null(zip_with(as_list(row), types, parse_cell)),
    )
    valid_rows = when(
        (size(labels) > 0) & (size(labels) == size(types)), _null_if_any_null(rows)
    )
    exploded_cells = posexplode_outer(flatten(valid_rows)).alias("at", "grid")
    cells_df = typed_df.select("request_id", "labels", LONG_STRINGS, exploded_cells)
    is_valid = cell.isNotNull()
    n_columns = size(labels)
    return cells_df.select(
        "request_id",
        when(is_valid, floor(col("at") / n_columns))
        .otherwise(-1)
        .cast("int")
        .alias("row_no"),
        when(is_valid, col("at") % n_columns).otherwise(-1).alias("column_no"),
        is_valid.alias("valid"),
        when(is_valid, restore_long_string(labels[col("at") % n_columns])).alias(
            "name"
        ),
        cell["number"].alias("number_value"),
        restore_long_string(cell["text"]).alias("text_value"),
    )
