import corpus_pipeline
from millrace.runtime import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_random_text,
    read_table_rows,
)
from tests.llm.test_near_dedup import brute_force_near_dedup
from tests.support import assert_rows


def test_each_stage_handles_edge_case_rows(spark, tiny):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(tiny, "labels", "doc_id", "quality")
        if quality
    }
    corpus = read_table_rows(tiny, "documents", "doc_id", "text")
    items = read_table_rows(tiny, "benchmark", "text")
    # Reversed high-quality texts still resemble prose but do not duplicate the corpus.
    words = [
        word
        for text in dict.fromkeys(text for n, text in corpus if n in high_quality_ids)
        for word in text.split()
    ][::-1]
    a, b, c, d, e, f = (
        " ".join(words[start : start + 1500 : 10]) for start in range(0, 9000, 1500)
    )
    extra_rows = [
        (1000, f"{a}\n{b}\n{c}"),
        (1001, f"{d}\n{a}\n{b}\n{c}"),
        (1002, e),
        (1002, e),
        (1003, replace_random_words(e, 0, 1)),
    ]
    extra_rows += [
        (1004, f"{f} {items[0][0]}"),
        (1005, "BUY!! NOW!! " * 50),
        (1006, None),
        (1007, ""),
        (None, e.lower()),
    ]
    docs = documents(spark, corpus + extra_rows)
    expected = {
        "quality": [1000, 1001, 1002, 1002, 1003, 1004, None],
        "line_dedup": [1000, 1001, 1002, 1002, 1003, 1004, None],
        "near_dedup": [1000, 1001, 1002, 1004],
        "decontamination": [1000, 1001, 1002],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, tiny))
        assert docs.dtypes == input_docs.dtypes
        assert_rows(
            docs.filter("coalesce(doc_id, 1000) >= 1000").select("doc_id"),
            zip(expected[name]),
        )
    assert docs.filter("NOT n_chars <=> length(text)").count() == 0
    tokenized = corpus_pipeline.STAGES[-1][1](spark, docs, tiny).filter(
        "doc_id >= 1000 AND n_tokens = size(ids)"
    )
    assert_rows(
        tokenized.select("doc_id", "text"), [extra_rows[0], (1001, d), (1002, e)]
    )


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, tmp_path):
    originals = [
        [generate_random_text(f"{n} {line}", 12) for line in range(20)]
        for n in range(10)
    ]
    near_duplicates = [
        [
            replace_random_words(line, line, 1) if i % 3 == 0 else line
            for i, line in enumerate(lines)
        ]
        for lines in originals
    ]
    docs = documents(spark, enumerate(map("\n".join, originals + near_duplicates)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for stage in (
        corpus_pipeline.delete_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert_rows(docs.select("doc_id", "text"), enumerate(map("\n".join, originals)))


def test_run_drops_only_low_quality_duplicate_and_contaminated_documents(spark, tiny):
    texts = dict(corpus_pipeline.run(spark, tiny).select("doc_id", "text").collect())
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(tiny, "labels", "doc_id", "quality")
        if not quality
    }
    assert len(set(texts.values())) == len(texts) and not low_quality_ids & texts.keys()

    filtered_docs = corpus_pipeline.filter_quality(
        spark, spark.read.parquet(f"{tiny}/documents.parquet"), tiny
    )
    line_deduped_docs = corpus_pipeline.delete_repeated_lines(
        spark, materialize(filtered_docs), tiny
    )
    line_deduped_texts = dict(line_deduped_docs.select("doc_id", "text").collect())
    items = read_table_rows(tiny, "benchmark", "text")
    uncontaminated_ids = {
        doc_id
        for doc_id, text in line_deduped_texts.items()
        if not any(item in text for (item,) in items)
    }
    originals = [
        row
        for row in read_table_rows(tiny, "documents", "doc_id", "text")
        if row[0] in line_deduped_texts
    ]
    near_duplicate_ids = {
        doc_id
        for doc_id, _, is_retained in brute_force_near_dedup(originals)
        if not is_retained
    }
    assert (
        len(uncontaminated_ids) > 150
        and texts.keys() == uncontaminated_ids - near_duplicate_ids
    )
    assert not any(
        item in text
        for (item,) in read_table_rows(tiny, "benchmark", "text")
        for text in texts.values()
    )


def test_empty_tables(spark, tiny, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
