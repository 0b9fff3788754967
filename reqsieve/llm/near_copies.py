"""Keep one document per near-duplicate group, even if their shared lines were already removed from all but the first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from reqsieve.llm.frames import (
    pack_columns,
    shuffle_cleanup,
    document_key,
    is_first_occurrence,
    restore_columns,
    stage,
    sanitize_text,
)
from reqsieve.llm.jaccard_join import JaccardJoin, find_linked_documents
from reqsieve.operators.joins import join_group_aggregates, hint_shuffle_join
from reqsieve.storage.workspace import checkpoint, scratch_scope


def _line_hashes() -> Column:
    return transform(split(sanitize_text(), "\n"), lambda line: xxhash64(line))


def _find_original_duplicates(
    docs: DataFrame, originals: DataFrame, jaccard_join: JaccardJoin
) -> DataFrame:
    """Return each ``doc`` whose original is in the same similarity class as that of a document with a lower id."""
    original_hashes = originals.select(
        document_key().alias("doc"), _line_hashes().alias("former_lines")
    )
    linked = original_hashes.join(find_linked_documents(originals, jaccard_join), "doc")
    originals_by_id = linked.groupBy("doc.doc_id").agg(
        F.min(struct("doc", "leader", "former_lines")).alias("before")
    )
    current_hashes = docs.select(
        "doc_id", document_key().alias("doc"), _line_hashes().alias("lines")
    )
    matched_docs = current_hashes.join(originals_by_id, "doc_id").where(
        size(array_except("lines", "before.former_lines")) == 0
    )
    members = stage(matched_docs.select("doc", "before.leader"))
    classes = stage(
        members.groupBy("leader").agg(
            F.min("doc.doc_id").alias("lowest"), count("*").alias("n_rows")
        )
    )
    return (
        join_group_aggregates(members, classes, ["leader"], "n_rows", "doc")
        .where("doc.doc_id > lowest")
        .select("doc")
    )


def remove_near_duplicates(
    docs: DataFrame,
    originals: DataFrame | None = None,
    jaccard_join: JaccardJoin = JaccardJoin(),
) -> DataFrame:
    """Return the rows ``assign_similarity_classes`` keeps, minus those that originally near-duplicated an earlier one.

    A document's original is the text with its ``doc_id`` in ``originals``, provided it contains all the document's
    lines. Among documents whose originals are in the same class, the lowest id is kept. A null id has no original; if
    several linked originals share an id, the one with the lowest hash is used. Null, empty and blank texts form one
    class, texts are compared without truncation, duplicate rows are reduced to one, and other columns pass through.
    """
    spark = docs.sparkSession
    with scratch_scope(spark), shuffle_cleanup(spark):
        duplicates = checkpoint(
            find_linked_documents(docs, jaccard_join)
            .where("doc != leader")
            .select("doc")
        )
    if originals is not None:
        with scratch_scope(spark), shuffle_cleanup(spark):
            duplicates = duplicates.union(
                checkpoint(_find_original_duplicates(docs, originals, jaccard_join))
            )
    retained_docs = pack_columns(docs, doc=document_key()).join(
        hint_shuffle_join(duplicates, duplicates.count()), "doc", "left_anti"
    )
    return restore_columns(
        retained_docs.withColumn("is_first", is_first_occurrence("doc")).where(
            "is_first"
        ),
        docs,
    )
