import re

from pyspark.sql.functions import length

from prepmill.llm.documents import DocumentColumns, annotate
from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows


def test_joins_annotations_without_shuffling_unused_text_column(
    spark, either_size, capsys
):
    docs = create_documents_df(
        spark,
        [(1, "one"), (1, "one"), (1, "other"), (None, "none"), (2, None), (3, "")],
    )
    annotations_df = (
        docs.where("text != ''")
        .select(DocumentColumns().key(), length("text"))
        .distinct()
    )
    annotated_df = annotate(
        docs, DocumentColumns(), annotations_df, lambda size: {"size": size}
    )
    assert annotated_df.columns == [*docs.columns, "size"]
    sizes_df = annotated_df.select("doc_id", "size")
    sizes_df.explain("formatted")
    assert not re.search(r"Exchange\nInput .*text#", capsys.readouterr().out)
    assert_same_rows(
        sizes_df, [(1, 3), (1, 3), (1, 5), (None, 4), (2, None), (3, None)]
    )
