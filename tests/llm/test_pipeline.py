from collections import Counter

import corpus_pipeline
from tallyhouse.llm.queries import read
from tallyhouse.llm.staging import keep
from tests.helpers import make_df
from tests.llm import brute_force, corpora
from tests.llm.test_packing import expected_pieces, get_sequence_lengths


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    edge_case_docs = [
        (doc_id + 1000 if doc_id in range(20) else doc_id, text)
        for doc_id, text in corpora.make_edge_case_documents()
    ]
    docs_df = read(spark, small_dir, "documents").unionByName(
        corpora.table(spark, edge_case_docs), allowMissingColumns=True
    )
    stage_dfs = [
        corpora.with_clashing_columns(
            docs_df, "score", "kept", "removed", "n_words", "outcome"
        )
    ]
    for name, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(keep(stage_fn(spark, stage_dfs[-1], small_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    *stage_results, pieces = (df.collect() for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, substring_deduped = (
        [(row.doc_id, row.text) for row in result] for result in stage_results
    )
    assert set(filtered) < set(raw) and len(filtered) > 0.7 * len(raw)
    max_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(brute_force.normalize_documents(filtered))
    }
    assert sorted(brute_force.normalize_documents(exact_deduped)) == sorted(
        (doc_id, text) for text, doc_id in max_id_by_text.items()
    )
    representative_ids = {
        root for _, root, _ in brute_force.near_duplicate_classes(exact_deduped)
    }
    assert sorted(near_deduped) == sorted(
        doc for doc in exact_deduped if doc[0] in representative_ids
    )
    assert sorted(
        (doc_id, brute_force.words(text)) for doc_id, text in substring_deduped
    ) == [
        (doc_id, kept_words)
        for doc_id, n_words, kept_words, _ in brute_force.without_repeated_passages(
            near_deduped, 50
        )
        if kept_words or not n_words
    ]
    assert all(
        row.n_chars == len(row.text) and row.removed == "mine"
        for row in stage_results[-1]
    )
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == expected_pieces(
        substring_deduped
    )
    assert get_sequence_lengths(pieces)


def test_end_to_end_with_empty_input(spark, tmp_path):
    corpora.table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
