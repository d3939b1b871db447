"""Build fixed-length model inputs from one or two sequences of token ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    size,
)

from prepmill.functions.arrays import pad_array
from prepmill.operators.text.wordpieces import WordPieces

# Segment ids for the trailing [CLS] token and for padding in the left-padded layout.
_CLS_SEGMENT, _PAD_SEGMENT = 2, 3


def _run_length_decode(*runs: tuple[int, Column | int]) -> Column:
    return concat(*(array_repeat(lit(value), lit(count)) for value, count in runs))


def pair_masks(
    length_a: Column, length_b: Column, max_length: int
) -> dict[str, Column]:
    """Build `input_mask` and `segment_ids` from two segment lengths, which include special tokens."""
    return {
        "input_mask": pad_array(
            _run_length_decode((1, length_a + length_b)), max_length
        ),
        "segment_ids": pad_array(
            _run_length_decode((0, length_a), (1, length_b)), max_length
        ),
    }


def build_input_features(
    ids_a: Column,
    ids_b: Column,
    tokenizer: WordPieces,
    max_length: int,
    cls_last: bool = False,
) -> dict[str, Column]:
    """Build `input_ids`, `input_mask` and `segment_ids` for `[CLS] A [SEP] B [SEP]`. A null `ids_b` omits `B [SEP]`.

    With `cls_last`, the layout is `A [SEP] B [SEP] [CLS]`, left-padded, and the mask is 1 for padding.
    """
    cls, sep = (array(lit(tokenizer.id(token))) for token in ("[CLS]", "[SEP]"))
    segment_a = concat(ids_a, sep)
    segment_b = coalesce(concat(ids_b, sep), array())
    if not cls_last:
        return {
            "input_ids": pad_array(concat(cls, segment_a, segment_b), max_length),
            **pair_masks(size(segment_a) + 1, size(segment_b), max_length),
        }
    segment_ids = _run_length_decode(
        (0, size(segment_a)), (1, size(segment_b)), (_CLS_SEGMENT, 1)
    )
    return {
        "input_ids": pad_array(
            concat(segment_a, segment_b, cls), max_length, left=True
        ),
        "input_mask": pad_array(
            _run_length_decode((0, size(segment_ids))), max_length, 1, left=True
        ),
        "segment_ids": pad_array(segment_ids, max_length, _PAD_SEGMENT, left=True),
    }


def classifier_inputs(
    examples: DataFrame,
    tokenizer: WordPieces,
    max_length: int = 128,
    cls_last: bool = False,
) -> DataFrame:
    """Replace `text_a` and `text_b` with model input features, using longest-first truncation (B on ties)."""
    df = examples.withColumn("_ids", tokenizer.ids_of_each(array("text_a", "text_b")))
    token_budget = max_length - 3
    paired_length_a = f"least(size(_ids[0]), greatest({token_budget} - size(_ids[1]), {(token_budget + 1) // 2}))"
    max_length_a = f"if(size(_ids[1]) = 0, {token_budget + 1}, {paired_length_a})"
    truncation_exprs = {
        "_a": f"slice(_ids[0], 1, {max_length_a})",
        "_b": f"if(size(_ids[1]) = 0, NULL, slice(_ids[1], 1, {token_budget} - {max_length_a}))",
    }
    df = df.withColumns({name: expr(sql) for name, sql in truncation_exprs.items()})
    features = build_input_features(
        col("_a"), col("_b"), tokenizer, max_length, cls_last
    )
    return df.withColumns(features).drop("text_a", "text_b", "_ids", *truncation_exprs)
