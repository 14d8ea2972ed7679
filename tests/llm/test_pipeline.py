"""End-to-end tests of the pipeline from documents to packed sequences, using seeded test cases."""

import corpus_pipeline
from exolake.storage.scratch import materialize
from tests.llm.corpus import (
    assert_preserves_input_columns,
    write_corpus,
    documents,
    prose,
)
from tests.llm.test_toxicity import LABELS, TRAINING_ROWS, make_toxic_text
from tests.support import collect_sorted_rows

FOOTER = prose("footer", 20)
QUESTION = prose("question", 15)
SEEDED_ROWS = [
    (1000, make_toxic_text(1000)),
    (1001, f"{prose(1001)}\n{FOOTER}"),
    (1002, f"{prose(1002)}\n{FOOTER}"),
    (1003, f"{prose(1001)}\n{FOOTER}"),
    (1004, prose(1004, 300)),
    (1005, f"{prose(1004, 300)} ba"),
    (1006, f"{prose(1006)} {QUESTION}"),
    (1007, None),
    (1008, ""),
    (1009, prose(1009, 5000)),
    (1009, prose(1009, 5000)),
    (None, prose("no id")),
]


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    label_rows = [(doc_id, None, toxic) for doc_id, toxic in LABELS]
    data_dir = write_corpus(
        tmp_path, documents=TRAINING_ROWS, labels=label_rows, benchmark=[(1, QUESTION)]
    )
    docs_df = input_df = documents(spark, SEEDED_ROWS).selectExpr("*", "-1L AS n_chars")
    remaining_ids = [doc_id for doc_id, *_ in collect_sorted_rows(input_df, "doc_id")]
    dropped_ids_by_stage = {
        "toxicity": [1000],
        "line_dedup": [1003],
        "near_dedup": [1005, 1008, 1009],
        "decontamination": [1006],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(dropped_ids_by_stage)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == list(zip(remaining_ids))

    trimmed_row = docs_df.where("doc_id = 1002").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (prose(1002), len(prose(1002)))
    assert_preserves_input_columns(trimmed_row)
    assert collect_sorted_rows(
        pack(spark, docs_df, data_dir).where("piece = 0"), "doc_id"
    ) == list(zip(remaining_ids))


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
