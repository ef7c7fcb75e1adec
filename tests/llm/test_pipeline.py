from collections import Counter

import corpus_pipeline
from teamscore.sources.scratch import materialize
from tests.llm.support import (
    documents,
    frame,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)

PASSAGE = generate_text(15, "passage")


def write_benchmark(spark, data_dir):
    frame(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    clean_rows = [
        (n, generate_text(80, n, language), language, f"s{n % 3}")
        for n, language in enumerate(["ka", "br"] * 30)
    ]
    dirty_rows = [
        (100, "совсем другой язык", None, "s0"),
        (101, clean_rows[0][1].upper(), "ka", "s1"),
        (102, f"{generate_text(40, 102)} {PASSAGE}", "ka", "s1"),
        # The password is made up for the test.
        (103, f"{generate_text(40, 103)} password=made-up-value", "ka", "s2"),
    ]
    docs = with_clashing_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_texts())
    )
    expected_dropped_ids = [
        [100, 9000, 9001, 9002, 9005, 9006, None],
        [101, 9004],
        [102],
        [],
    ]

    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_dropped_ids):
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.select("doc_id").collect())
            for df in (docs, output_df)
        )
        assert (
            output_df.dtypes == docs.dtypes
            and ids_after + Counter(dropped_ids) == ids_before
        )
        docs = output_df
    redacted_row = docs.where("doc_id = 103").first()
    assert redacted_row.text.endswith(
        "password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    input_sizes, mixed_sizes = Counter(), Counter()
    for word_counts, df in (
        (input_sizes, docs),
        (mixed_sizes, corpus_pipeline.mix_sources(spark, docs, str(tmp_path))),
    ):
        for source, text in df.select("source", "text").collect():
            word_counts[source] += len(text.split())
    assert mixed_sizes.total() == input_sizes.total()
    assert all(
        mixed_sizes[source] == 3 * input_sizes[source] for source in ("s0", "s1", "s2")
    )


def test_end_to_end_run_mixes_cleaned_documents(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    # The commit hash and the token are made up for the test.
    commit = f"commit {'9f' * 20}"
    clean_rows = [
        (n, f"{generate_text(200, n)} {commit} token=made-up-value", "ka", "web")
        for n in range(20)
    ]
    dirty_rows = [
        (100, clean_rows[0][1], "ka", "web"),
        (101, PASSAGE, "ka", "web"),
        (102, None, "ka", "web"),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    excerpts = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {excerpt.doc_id for excerpt in excerpts} == set(range(20))
    word_counts = Counter(word for excerpt in excerpts for word in excerpt.text.split())
    assert word_counts == Counter(
        word
        for row in clean_rows
        for word in row[1].replace("made-up-value", "[REDACTED]").split()
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
