"""Read labelled sentences and sentence pairs in the file layouts of common public text classification benchmarks."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, from_csv, split

from prepmill.functions.columns import literal, evaluate_once
from prepmill.sources.lines import mark_first_lines


@dataclass(frozen=True)
class TaskLayout:
    """Field layout of a task's input lines. Positions are zero-based; negative positions count from the end.

    `labels` lists the classes in id order; if empty, the label is a numeric regression target. A layout without a
    `label` position is for test files, where every line is assigned the first class. `only` is a (position, value)
    equality filter on lines. Lines are tab-delimited with no quote handling unless `quoted_csv` is set.
    """

    text_a: int
    text_b: int | None
    label: int | None
    labels: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    header: bool = True
    field_count: int | None = None
    only: tuple[int, str] | None = None
    quoted_csv: bool = False


_NLI_LABELS = ("contradiction", "entailment", "neutral")
_BINARY_LABELS = ("0", "1")

# The published field positions and classes of each task's files.
TASK_LAYOUTS = {
    "entailment": TaskLayout(
        0, 1, 2, _NLI_LABELS, {"contradictory": "contradiction"}, field_count=3
    ),
    "xnli-dev": TaskLayout(6, 7, 1, _NLI_LABELS, only=(0, "zh")),
    "mnli": TaskLayout(8, 9, -1, _NLI_LABELS),
    "mnli-test": TaskLayout(8, 9, None, _NLI_LABELS),
    "mrpc": TaskLayout(3, 4, 0, _BINARY_LABELS),
    "mrpc-test": TaskLayout(3, 4, None, _BINARY_LABELS),
    "cola": TaskLayout(3, None, 1, _BINARY_LABELS, header=False),
    "cola-test": TaskLayout(1, None, None, _BINARY_LABELS),
    "sst-2": TaskLayout(0, None, 1, _BINARY_LABELS),
    "sst-2-test": TaskLayout(1, None, None, _BINARY_LABELS),
    "qnli": TaskLayout(1, 2, -1, ("entailment", "not_entailment")),
    "qnli-test": TaskLayout(1, 2, None, ("entailment", "not_entailment")),
    "sts-b": TaskLayout(7, 8, 9),
    "sts-b-test": TaskLayout(7, 8, None),
    "five-stars": TaskLayout(
        1,
        None,
        0,
        ("1", "2", "3", "4", "5"),
        header=False,
        field_count=2,
        quoted_csv=True,
    ),
}


def parse_labelled_lines(lines: DataFrame, layout: TaskLayout) -> DataFrame:
    """Add `text_a`, `text_b`, `label_id` and `error` (null for valid lines). Header lines are dropped."""
    if layout.header:
        lines = mark_first_lines(lines).where("NOT is_first").drop("is_first")
    if layout.quoted_csv:
        field_names = [f"f{i}" for i in range(layout.field_count)]
        record = from_csv(
            "line", ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
        )
        fields = array_compact(array(*(record[name] for name in field_names)))
    else:
        fields = split("line", "\t")
    rows = lines.withColumn("_fields", evaluate_once(fields))

    def get_field_sql(position: int | None) -> str:
        return (
            "string(NULL)"
            if position is None
            else f"try_element_at(_fields, {position + (position >= 0)})"
        )

    if layout.only:
        rows = rows.where(
            f"{get_field_sql(layout.only[0])} = {literal(layout.only[1])}"
        )
    if layout.label is None:
        label_id = "0" if layout.labels else "0D"
    elif layout.labels:
        canonical_labels = {name: name for name in layout.labels} | dict(layout.aliases)
        when_clauses = (
            f"WHEN {literal(text)} THEN {layout.labels.index(name)}"
            for text, name in canonical_labels.items()
        )
        label_id = f"CASE {get_field_sql(layout.label)} {' '.join(when_clauses)} END"
    else:
        label_id = f"try_cast({get_field_sql(layout.label)} AS double)"
    max_position = max(layout.text_a, layout.text_b or 0, layout.label or 0)
    is_malformed = (
        f"size(_fields) != {layout.field_count}"
        if layout.field_count
        else f"size(_fields) <= {max_position}"
    )
    return rows.selectExpr(
        "* EXCEPT (_fields)",
        f"{get_field_sql(layout.text_a)} AS text_a",
        f"{get_field_sql(layout.text_b)} AS text_b",
        f"{label_id} AS label_id",
        f"CASE WHEN {is_malformed} THEN 'wrong number of fields' WHEN {label_id} IS NULL THEN 'bad label' END AS error",
    )


def read_labelled_folders(
    spark: SparkSession, folder: str, labels: tuple[str, ...] = ("neg", "pos")
) -> DataFrame:
    """Read each `.txt` file as one (`path`, `text_a`, `text_b`, `label_id`) row, labelled by its subfolder name."""
    texts = spark.read.text(
        [f"{folder}/{label}" for label in labels],
        wholetext=True,
        pathGlobFilter="*.txt",
    )
    return texts.selectExpr(
        "_metadata.file_path AS path",
        "replace(value, '<br />', ' ') AS text_a",
        "string(NULL) AS text_b",
        f"int(array_position({literal(labels)}, split_part(_metadata.file_path, '/', -2))) - 1 AS label_id",
    )
