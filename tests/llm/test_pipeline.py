import random

import corpus_pipeline
from tests.comparing import collect_sorted
from tests.llm.corpus import apply_random_edits, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def write_inputs(
    spark, data_dir, docs: list[tuple], benchmark_items: list[tuple]
) -> str:
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, benchmark_items, ITEMS_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 300) for _ in range(5)]
    benchmark_text = generate_text(rng, 30)
    docs = [(doc_id, text, "xx") for doc_id, text in enumerate(clean_texts)]
    docs += [
        docs[0],
        (5, f"{generate_text(rng, 5000)} {benchmark_text}", None),
        (None, generate_text(rng, 50), "xx"),
    ]
    docs += [(10, None, "xx"), (11, "", "xx"), (12, "123 !!!", None)]
    docs += [
        (20, clean_texts[1].upper(), "xx"),
        (21, apply_random_edits(rng, clean_texts[2], 3), "xx"),
    ]
    docs += [(30, f"{generate_text(rng, 100)} {benchmark_text}", "xx")]
    data_dir = write_inputs(spark, tmp_path, docs, [(1, benchmark_text)])
    current_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}

    for name, stage in corpus_pipeline.STAGES:
        stage(spark, current_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df, current_df = current_df, spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted(
                previous_df.select("doc_id").exceptAll(current_df.select("doc_id"))
            )
        ]
        assert name == "packing" or current_df.dtypes == previous_df.dtypes

    assert dropped_ids == {
        "language_id": [10, 11, 12],
        "near_duplicates": [0, 20, 21],
        "decontamination": [30],
        "packing": [],
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))

    assert packed.count() == 0 and "sequence_id" in packed.columns
