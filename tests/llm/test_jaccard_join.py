import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reqsieve.llm import jaccard_join, queries
from reqsieve.llm.jaccard_join import JaccardJoin, assign_similarity_classes
from reqsieve.llm.lsh_forest import DEPTH, LshForest
from reqsieve.llm.near_copies import remove_near_duplicates
from reqsieve.llm.shingles import jaccard_matrix, compute_minhash_signatures
from tests.llm.support import (
    create_df,
    edge_case_documents,
    generate_text,
    add_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_tuples


def similarities(texts: list[str | None]) -> np.ndarray:
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    overlaps = np.array(
        [
            [len(a & b) for b in shingle_sets[:n]] + [0] * (len(shingle_sets) - n)
            for n, a in enumerate(shingle_sets)
        ]
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = overlaps + overlaps.T + np.diag(sizes)
    return overlaps / (sizes[:, None] + sizes - overlaps)


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Compute ``(doc_id, class_id, n_links)`` for each row by comparing all pairs."""
    adjacency = similarities([text for _, text in rows]) >= 0.8
    min_ids = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while (
        min_ids != (next_min_ids := np.where(adjacency, min_ids, np.inf).min(axis=1))
    ).any():
        min_ids = next_min_ids
    class_ids = [None if np.isinf(doc_id) else int(doc_id) for doc_id in min_ids]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            class_ids,
            (adjacency.sum(axis=1) - 1).tolist(),
        )
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aB  \n", max_size=40), min_size=1, max_size=6))
def test_jaccard_matrix_is_exact(texts):
    assert (jaccard_matrix(pa.array(texts)) == similarities(texts)).all()


def test_minhash_estimates_jaccard_similarity():
    rng = random.Random(1)
    texts = [
        original := generate_text(rng, 200),
        *(apply_random_edits(rng, original, n) for n in (0, 2, 5, 20, 200)),
    ]
    signatures = compute_minhash_signatures(pa.array(texts), 2_000, seed=1)
    assert np.allclose(
        (signatures == signatures[0]).mean(axis=1), similarities(texts)[0], atol=0.04
    )


def test_lsh_prefix_is_shortened_only_as_needed_for_target_recall(spark):
    rng = random.Random(2)
    forest = LshForest(target_recall=0.9999)

    def compute_prefix_length(n_edits: int) -> int:
        originals = [generate_text(rng, 200) for _ in range(200)]
        texts = create_df(
            spark,
            list(
                enumerate(
                    originals
                    + [apply_random_edits(rng, text, n_edits) for text in originals]
                )
            ),
        )
        paths_df = texts.select("doc_id", forest.paths(col("text"), 5)).toDF(
            "node", "paths"
        )
        return forest.prefix_length(paths_df, 0.8)

    assert compute_prefix_length(4) < compute_prefix_length(1) == DEPTH


def test_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    cluster_text = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    passage = generate_text(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, cluster_text, rng.randint(0, 3)) for _ in range(150)),
        *chain,
        *(f"{passage} {generate_text(rng, 15)}" for _ in range(30)),
        *[
            "Too short",
            "too\nSHORT",
            "a b c d e f g h",
            "a b c d e f g h i",
            "a b c d e f g",
        ],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_documents()]
    docs = add_clashing_columns(create_df(spark, rows), "class_id")
    result = check_and_drop_clashing_columns(
        assign_similarity_classes(docs, JaccardJoin(block_texts=16))
    )
    assert_rows_equal(
        result.select(["doc_id", "class_id", "n_links"]), brute_force(rows)
    )
    kept_ids = collect_tuples(result.filter(result["kept"]).select(["doc_id"]))
    assert_rows_equal(
        kept_ids, [*{(class_id,) for _, class_id, _ in brute_force(rows)}, (9_100,)]
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_visits = jaccard_join._visits
    row_counts = []

    def spy_visits(*args):
        row_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    story = generate_text(rng, 150)
    rows = list(
        enumerate(
            apply_random_edits(rng, story, 1 if n < 600 else 3) for n in range(605)
        )
    )
    result = assign_similarity_classes(
        create_df(spark, rows), JaccardJoin(block_texts=16)
    )
    assert_rows_equal(result.select("doc_id", "class_id", "n_links"), brute_force(rows))
    # Each text is compared with the few outliers instead of all 38 blocks.
    assert row_counts[0] <= 3 * len(rows)


def test_sparse_cluster_is_verified_in_batches_without_losing_links(spark, monkeypatch):
    rng = random.Random(6)
    original_read = jaccard_join.read_together
    batch_counts = []

    def spy_read(batches):
        batch_counts.append(len(batches))
        return original_read(batches)

    monkeypatch.setattr(jaccard_join, "read_together", spy_read)
    story = generate_text(rng, 80)
    rows = [(n, apply_random_edits(rng, story, 2)) for n in range(48)]
    result = assign_similarity_classes(
        create_df(spark, rows), JaccardJoin(block_texts=16, min_wave_bytes=1)
    )
    assert_rows_equal(result.select("doc_id", "class_id", "n_links"), brute_force(rows))
    assert batch_counts[0] > 1 and any(n_links for *_, n_links in brute_force(rows))


def test_shortened_near_duplicate_is_detected_from_original_text(spark):
    rng = random.Random(5)
    story = generate_text(rng, 200)
    ending = generate_text(rng, 10)
    other = generate_text(rng, 200)
    originals = [
        (1, story),
        (2, f"{story}\n{ending}"),
        (3, f"{other}\n{ending}"),
        (4, story),
        *edge_case_documents(),
    ]
    # Document 4 is not a shortened version of its original, so only its current text is compared.
    rows = [
        (1, story),
        (2, ending),
        (3, other),
        (4, generate_text(rng, 50)),
        *edge_case_documents(),
    ]
    deduped = check_and_drop_clashing_columns(
        remove_near_duplicates(
            add_clashing_columns(create_df(spark, rows)), create_df(spark, originals)
        )
    )
    edge_case_ids = [9_000, 9_003, 9_004, 9_005, 9_006, 9_100, 9_100, None]
    assert_rows_equal(
        deduped.select(["doc_id"]), [(doc_id,) for doc_id in (1, 3, 4, *edge_case_ids)]
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_similarity_classes(create_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample(spark, sample):
    expected = brute_force([(doc.doc_id, doc.text) for doc in sample.documents])
    assert_rows_equal(
        queries.jaccard_join(spark, sample.dir),
        [(*row, row[0] == row[1]) for row in expected],
    )
