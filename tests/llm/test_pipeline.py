from pathlib import Path

import corpus_pipeline
from foldwise.sources.tables import read_table, create_small_df
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    perturb_text,
    edge_case_documents,
    prose,
    tokenizer_file,
)

COLUMNS = ", lang string, source string, n_chars long, notes map<string, int>"


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    docs_df = make_documents_df(
        spark, [(*row, None, None, None, [("a", 1)]) for row in doc_rows], COLUMNS
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_filters_its_targets_and_keeps_clean_documents(spark, tmp_path):
    multiline_text = "\n".join(prose(seed, 15) for seed in range(3))
    benchmark_text = prose("item", 25)
    rows = [
        (1, multiline_text),
        (2, "too short"),
        (3, f"{prose(30, 40)}\n{multiline_text}"),
        (4, multiline_text),
        (5, prose(50, 200)),
    ]
    rows += [
        (6, perturb_text(prose(50, 200), 0.02, 0)),
        (7, f"{prose(70, 60)} {benchmark_text}"),
        *edge_case_documents(),
    ]
    write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    docs_df, ids_after_stage = read_table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").schema == docs_df.schema
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_after_stage.append(
            sorted(
                row.doc_id for row in docs_df.filter("doc_id BETWEEN 1 AND 7").collect()
            )
        )
    assert ids_after_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        [1, 3, 5],
    ]
    assert docs_df.filter("doc_id = 3").select("text", "n_chars").first() == (
        prose(30, 40),
        len(prose(30, 40)),
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").count()
        == docs_df.count()
    )


def test_each_stage_handles_edge_cases_as_documented(spark, tmp_path):
    edge_cases = edge_case_documents()
    clean_lines = [prose(seed, 12) for seed in range(20, 32)]
    near_duplicate_row = 9, "\n".join([*clean_lines[:-1], prose("changed", 12)])
    rows = [*edge_cases, (8, "\n".join(clean_lines)), near_duplicate_row]
    benchmark_text = edge_cases[3][1]
    write_tables(spark, tmp_path, rows, [(None, benchmark_text)])
    docs_df = read_table(spark, str(tmp_path), "documents")
    repetitive_row = (1003, dict(edge_cases)[1003])
    expected = {
        "quality_rules": [
            row
            for row in rows
            if len((row[1] or "").split()) >= 20 and row != repetitive_row
        ],
        "line_dedup": [
            (doc_id, text or "")
            for doc_id, text in rows
            if (doc_id, text)
            not in ((None, benchmark_text), near_duplicate_row, repetitive_row)
        ],
        "near_dedup": set(rows)
        - {(-2, ""), (None, None), (None, benchmark_text), near_duplicate_row},
        "decontamination": [row for row in rows if row[1] != benchmark_text],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        assert_rows(
            stage(spark, docs_df, str(tmp_path)).select("doc_id", "text"),
            expected[name],
        )
    first_pieces_df = (
        packing_stage(spark, docs_df, str(tmp_path))
        .filter("piece = 0")
        .selectExpr("doc_id", "length = 1")
    )
    assert_rows(
        first_pieces_df, [(doc_id, not (text or "").strip()) for doc_id, text in rows]
    )


def test_readme_corpus_example_runs(spark, small_dir, tmp_path):
    section = (
        (Path(__file__).parents[2] / "README.md")
        .read_text()
        .split("## Prepare a text corpus")[1]
    )
    namespace = {
        "spark": spark,
        "data_dir": small_dir,
        "output": tmp_path,
        "tokenizer_file": tokenizer_file(),
    }
    exec(section.split("```python")[1].split("```")[0], namespace)
    assert (
        not namespace["pieces"].filter("length(ids) != 4 * length").count()
        and namespace["store"].get(0)[-1] == 1
    )


def test_readme_scores_triples_and_clusters_example_runs(spark, small_dir, tmp_path):
    section = (
        (Path(__file__).parents[2] / "README.md")
        .read_text()
        .split("## Prepare a text corpus")[1]
    )
    namespace = {"spark": spark, "data_dir": small_dir, "output": tmp_path}
    exec(section.split("```python")[2].split("```")[0], namespace)
    totals_by_lang = (
        namespace["scores"]
        .join(namespace["documents"], "doc_id")
        .groupBy("lang")
        .sum("score", "n_tokens")
        .collect()
    )
    assert max(totals_by_lang, key=lambda row: row[1] / row[2]).lang == "en"
    assert (
        namespace["triples"].count()
        and namespace["clusters"].select("cluster").distinct().count() == 20
    )


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
