from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiclake.session import create_local_df
from civiclake.storage.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEM = generate_prose("benchmark item", 25)
PASSAGE = generate_prose("passage", 51)

# Synthetic documents with defects that each target one pipeline stage.
SYNTHETIC_DOCS = [
    (1, generate_prose(1, 200)),
    (2, generate_prose(2, 200).replace(" ", " | ")),
    (3, f"Home | News | About\n{generate_prose(3, 200)}"),
    (4, generate_prose(4, 200)),
    (5, f"{generate_prose(4, 200)} And one more sentence."),
    (6, f"{generate_prose(6, 100)}!\n{PASSAGE}"),
    (7, f"{generate_prose(7, 100)}?\n{PASSAGE}"),
    (8, f"{generate_prose(8, 100)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_documents_df(spark, SYNTHETIC_DOCS).withColumns(
        {"lang": F.lit("xx"), "n_chars": F.length("text").cast("long")}
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defect(spark, folder):
    docs_df, ids_per_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    input_dtypes = docs_df.dtypes
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_per_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 4, 6, 7, 8],
        [1, 3, 4, 6, 7, 8],
        [1, 3, 4, 6, 7],
    ]
    expected_texts = {
        **{n: generate_prose(n, 200) for n in (1, 3, 4)},
        6: generate_prose(6, 100) + "!",
        7: generate_prose(7, 100) + "?",
    }
    assert sorted(docs_df.collect()) == [
        (doc_id, text, "xx", len(text)) for doc_id, text in expected_texts.items()
    ]
    assert sorted(run(spark, folder).collect()) == sorted(
        STAGES[-1][1](spark, docs_df, folder).collect()
    )


@pytest.mark.parametrize(
    "name, removed",
    [
        ("quality_rules", [1, 2, 3, 4, 5, None, -(2**63)]),
        ("minhash_near_dedup", [7]),
        ("suffix_array_dedup", [1, 2, 3, 7, 7, None, -(2**63)]),
        ("benchmark_decontamination", []),
        ("packing", []),
    ],
)
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, removed
):
    stage = dict(STAGES)[name]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert Counter([*(row.doc_id for row in result_df.collect()), *removed]) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert stage(spark, docs_df.limit(0), folder).collect() == []
