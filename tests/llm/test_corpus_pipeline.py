"""End-to-end tests of the five stages from raw documents to batches, on a synthetic corpus with injected edge cases."""

from random import Random

import pytest

import corpus_pipeline
from floorwave.llm.tables import SCHEMAS, get_column_names, read_corpus
from floorwave.llm.tokens import load_encoding
from floorwave.runtime import stage_table
from tests.llm.support import SYLLABLES, random_text, with_conflicting_columns
from tests.support import collect_sorted


def write_corpus_tables(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    rng = Random(21)
    benchmark_text = random_text(rng, 30)
    repeated_text = "\n".join(random_text(rng, 8) for _ in range(30))
    languages = dict(enumerate(list(SYLLABLES) * 30))
    clean_texts = {
        doc_id: random_text(rng, 200, language)
        for doc_id, language in languages.items()
    }
    edge_case_texts = {
        100: None,
        101: "1234 5678",
        102: "Совсем другой язык",
        103: repeated_text,
        104: repeated_text,
        105: f"{random_text(rng, 300)}\n{repeated_text}",
        106: clean_texts[0],
        107: f"{clean_texts[3]} kalo",
        108: f"{random_text(rng, 80)} {benchmark_text}.",
        109: benchmark_text,
    }
    texts = clean_texts | edge_case_texts
    languages |= dict.fromkeys(range(103, 110), "aa")
    rows = [
        (doc_id, text, languages.get(doc_id), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
    )

    docs = read_corpus(spark, data_dir, "documents")
    stage_diffs = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage_table(
            stage_fn(
                spark,
                with_conflicting_columns(docs, "score", "n_hit", "n_removed", "key"),
                data_dir,
            )
        )
        assert (
            docs.columns == get_column_names("documents")
            and docs.where("n_chars != length(text)").isEmpty()
        )
        previous_texts, texts = texts, dict(collect_sorted(docs, "doc_id", "text"))
        stage_diffs.append(
            (
                previous_texts.keys() - texts.keys(),
                {
                    doc_id
                    for doc_id, text in texts.items()
                    if text != previous_texts[doc_id]
                },
            )
        )
    assert stage_diffs == [
        ({100, 101, 102}, set()),
        ({104}, {105}),
        ({106, 107}, set()),
        ({109}, {108}),
    ]
    assert benchmark_text not in texts[108] and docs.count() == len(texts)

    batches = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(batches) == collect_sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    )
    assert {doc_id for (doc_id,) in collect_sorted(batches, "doc_id")} == texts.keys()


def test_export_resumes_after_failure_and_batches_decode_to_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    rng = Random(22)
    output_dir = tmp_path / "out"
    stages = corpus_pipeline.STAGES
    benchmark_text = random_text(rng, 30)
    clean_texts = {
        doc_id: random_text(rng, word_count)
        for doc_id, word_count in enumerate([90, 20, 2500] * 10)
    }
    raw_texts = clean_texts | {
        0: f"{clean_texts[0]} {benchmark_text}",
        30: clean_texts[2],
    }
    rows = [(doc_id, text, "aa", None, len(text)) for doc_id, text in raw_texts.items()]
    data_dir = write_corpus_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )

    def failing_stage(spark, docs, data_dir):
        return docs.selectExpr("CAST(raise_error('stopped') AS string) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("decontamination", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.export(spark, data_dir, output=str(output_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    batches = {
        batch.batch_id: batch
        for batch in corpus_pipeline.export(
            spark, data_dir, output=str(output_dir)
        ).collect()
    }

    tokens = {doc_id: [] for doc_id in clean_texts}
    encoding = load_encoding()
    for packing_row in (
        spark.read.parquet(f"{output_dir}/packing/attempt-0").orderBy("piece").collect()
    ):
        batch = batches[packing_row.batch_id]
        assert batch.doc_ids[packing_row.slot] == packing_row.doc_id
        tokens[packing_row.doc_id] += batch.input_ids[packing_row.slot][
            : packing_row.n_tokens
        ]
    decoded_texts = {
        doc_id: encoding.decode(token_ids[:-1]) for doc_id, token_ids in tokens.items()
    }
    assert decoded_texts == clean_texts | {
        0: raw_texts[0].replace(benchmark_text, " … ")
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2])
def test_handles_empty_and_all_null_corpora(spark, tmp_path, rows):
    batches = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, documents=rows, benchmark=[])
    )
    assert collect_sorted(batches, "doc_id", "n_tokens") == [(None, 1)] * bool(rows)
