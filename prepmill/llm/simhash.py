"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, isnull

from prepmill.functions.columns import named
from prepmill.llm.components import connected_components
from prepmill.llm.covering import BITS, find_near_duplicate_edges
from prepmill.llm.documents import (
    DocumentColumns,
    annotate,
    iter_text_bytes,
    unique_column_name,
)
from prepmill.operators.lookups import join_lookup
from prepmill.workspace import materialize

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, or all words if there are fewer. A fingerprint bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting repeats. Null or blank text has fingerprint 0 and is linked like any other.
    Fingerprints are deduplicated before the search, so large groups of exact duplicates add no search cost.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    fields: DocumentColumns = DocumentColumns()

    def fingerprint(self, text: Column) -> Column:
        """Compute the SimHash fingerprint of the full text as a signed long."""
        shingle_size, seed = self.shingle_words, self.seed

        def compute_fingerprint(text: bytes) -> bytes:
            words = text.lower().split()
            shingles = map(
                b" ".join,
                zip(
                    *(
                        islice(words, i, None)
                        for i in range(min(shingle_size, len(words)))
                    )
                ),
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8"
            )
            bit_counts = np.zeros(BITS, np.int64)
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                bits = np.unpackbits(
                    hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
                )
                bit_counts += bits.reshape(-1, BITS).sum(0, dtype=np.uint16)
            return np.packbits(bit_counts > len(hashes) // 2).tobytes()

        @arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.frombuffer(
                    b"".join(map(compute_fingerprint, iter_text_bytes(texts))), "<i8"
                )
            )

        return simhash(text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in the component) for each input row.

        Other columns are ignored. Rows with a null id are included; `component_id` is null only if no member has an id.
        """
        return self._members(docs).select(
            col("key.id").alias("doc_id"), "fingerprint", "component_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, with all columns. If ids tie, only one row is kept."""
        members = (
            self._members(docs)
            .where("has_company")
            .groupBy("root", "key", "component_id")
            .count()
        )
        members = materialize(members)
        min_keys = (
            members.where("key.id <=> component_id")
            .groupBy("root")
            .agg(F.min("key").alias("first"))
        )
        keep_flags = join_lookup(members, materialize(min_keys), ["root"]).withColumn(
            "stays", expr("key = first")
        )
        keep_flags = keep_flags.where("count > 1 OR NOT stays").select("key", "stays")
        keep_col = unique_column_name(docs, "stays")
        flagged = annotate(
            docs, self.fields, keep_flags, lambda keep_flag: {keep_col: keep_flag}
        )
        deduplicated = flagged.where(isnull(keep_col))
        if not keep_flags.where("stays").isEmpty():
            deduplicated = deduplicated.union(
                flagged.where(col(keep_col)).dropDuplicates(list(self.fields))
            )
        return deduplicated.drop(keep_col)

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return `key`, `fingerprint`, `has_company`, `component_id` and `root` for each row.

        `has_company` is true if the component has multiple rows, and `root` is the component's minimum fingerprint.
        """
        rows = docs.select(self.fields.key(), self.fingerprint(named(self.fields.text)))
        rows = materialize(rows.toDF("key", "fingerprint"))
        fingerprints = materialize(
            rows.groupBy("fingerprint").agg(
                F.min("key.id").alias("id"), count("*").alias("rows")
            )
        )
        roots = connected_components(
            find_near_duplicate_edges(
                fingerprints.select("fingerprint"), self.max_distance
            )
        )
        roots = roots.withColumnRenamed("node", "fingerprint")

        def with_root(df: DataFrame) -> DataFrame:
            return join_lookup(df, roots, ["fingerprint"]).withColumn(
                "root", coalesce("root", "fingerprint")
            )

        groups = (
            with_root(fingerprints)
            .groupBy("root")
            .agg(F.min("id").alias("first"), F.sum("rows").alias("rows"))
        )
        members = join_lookup(
            with_root(rows), materialize(groups.where("rows > 1")), ["root"]
        )
        component_exprs = (
            "rows IS NOT NULL AS has_company",
            "nvl(first, key.id) AS component_id",
        )
        return members.selectExpr("key", "fingerprint", *component_exprs, "root")
