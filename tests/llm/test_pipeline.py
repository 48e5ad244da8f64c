"""Corpus pipeline tests. The corpus, toxic term and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from marketloom.llm.queries import read_corpus_table
from marketloom.runtime.scratch import materialize
from tests.llm.corpus import TextGenerator, create_df
from tests.support import values

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    generator = TextGenerator()
    benchmark_text = generator.text(40)
    clean_texts = {i: generator.text(150) for i in range(100)} | {
        100: generator.text(50_000)
    }
    dropped_by_stage = {
        "toxicity": {i: f"{generator.text(80)} grobnik" for i in range(200, 230)},
        "language_id": {
            300: None,
            301: "",
            302: "1 2 3",
            303: TextGenerator(1, "xq zv wj").text(200),
        },
        "jaccard_join": {
            400: clean_texts[0],
            401: generator.edited(clean_texts[1], 1),
            402: clean_texts[2].upper(),
            None: generator.text(99),
        },
        "decontamination": {
            500: f"{generator.text(300)} {benchmark_text} {generator.text(9)}"
        },
        "packing": {},
    }
    texts = clean_texts | {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    records = [
        (doc_id, text, "aa" if doc_id in range(90) else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in dropped_by_stage["toxicity"])) for doc_id in texts]
    benchmark = [(1, benchmark_text), (2, None)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=records + records[:5],
        labels=labels,
        benchmark=benchmark,
    )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir))
        remaining_ids -= dropped_by_stage[name].keys()
        assert set(values(result_df, "doc_id")) == remaining_ids
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    assert values(docs_df.filter("piece = 0"), "doc_id") == list(clean_texts)


@pytest.mark.parametrize("records", [[], [(1, None, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, records):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=records)
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
