"""End-to-end tests for the corpus pipeline, using the sample corpus plus a synthetic case for each stage."""

import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tailback.llm import queries
from tailback.llm.tokenizing import ids_to_bytes
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.building import documents, generate_text, with_conflicting_columns

CLEAN, JUNK, COPY, QUOTING, NEAR_COPY, CONTAMINATED = range(10_000, 10_006)


@pytest.fixture(scope="module")
def planted(larger_dir):
    """Build synthetic texts from the sample's words, reordered so that they match no sample document."""
    high_quality_ids = {
        row["doc_id"] for row in read_rows(larger_dir, "labels") if row["quality"]
    }
    english_docs = [
        row for row in read_rows(larger_dir, "documents") if row["lang"] == "en"
    ]
    word_pool = " ".join(
        row["text"] for row in english_docs if row["doc_id"] in high_quality_ids
    ).split()[::-3]
    lines = [
        " ".join(word_pool[start : start + 60]).rstrip(".,") + "."
        for start in range(0, 720, 60)
    ]
    item = max(
        (row["text"] for row in read_rows(larger_dir, "benchmark")), key=len
    ).replace("\n", " ")
    return {
        CLEAN: "\n".join(lines[:4]),
        JUNK: "\n".join(lines[4:6]).replace(" ", "$$$ "),
        COPY: "\n".join(lines[:4]),
        QUOTING: "\n".join([lines[6], *lines[1:3], lines[7]]),
        NEAR_COPY: "\n".join(
            f"{line} The." if n else line.lower() for n, line in enumerate(lines[:4])
        ),
        CONTAMINATED: "\n".join(
            [lines[8], f"{lines[9]} {item} {lines[10]}", lines[11]]
        ),
    }


def test_each_stage_drops_its_synthetic_case_and_remaining_documents_are_packed(
    spark, larger_dir, tokenizer_dir, planted, tmp_path
):
    sample = pq.read_table(f"{larger_dir}/documents.parquet")
    synthetic_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in planted.items()
    ]
    corpus = pa.concat_tables(
        [sample, pa.Table.from_pylist(synthetic_rows, sample.schema)]
    )
    pq.write_table(corpus, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{larger_dir}/{name}.parquet", tmp_path)
    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out"))

    expected_ids = set(planted)
    for (name, _), dropped_id in zip(
        corpus_pipeline.STAGES, (JUNK, COPY, NEAR_COPY, CONTAMINATED), strict=False
    ):
        table = pq.read_table(tmp_path / "out" / name)
        retained_docs = {row["doc_id"]: row for row in table.to_pylist()}
        expected_ids.remove(dropped_id)
        assert (
            table.column_names == sample.column_names
            and retained_docs.keys() & planted.keys() == expected_ids
        )
        assert all(row["n_chars"] == len(row["text"]) for row in retained_docs.values())
    assert (
        len(retained_docs) > 0.7 * len(sample)
        and retained_docs[CLEAN]["text"] == planted[CLEAN]
    )
    assert (
        retained_docs[QUOTING]["text"].split("\n") == planted[QUOTING].split("\n")[::3]
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    assert {piece["doc_id"] for piece in pieces} == retained_docs.keys()
    assert [piece["ids"] for piece in pieces if piece["doc_id"] == QUOTING] == [
        ids_to_bytes(
            [
                *tokenizer.encode(
                    retained_docs[QUOTING]["text"], add_special_tokens=False
                ).ids,
                1,
            ]
        )
    ]


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, larger_dir, name, stage):
    rows = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, generate_text(100_000, "long")),
        *[(-4, generate_text(30, "twice"))] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed_chars", "kept", "contaminated", "sequence_id"
    )
    docs_df = docs_df.selectExpr(
        "*", "bigint(NULL) AS n_chars", "string(NULL) AS source"
    )
    result_df = stage(spark, docs_df, larger_dir)
    if name == "packing":
        assert collect_sorted_tuples(
            result_df.filter("start = 0"), "doc_id"
        ) == collect_sorted_tuples(docs_df, "doc_id")
    else:
        expected_df = docs_df.distinct() if name == "minhash_near_dedup" else docs_df
        assert result_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
            result_df, "*"
        ) == collect_sorted_tuples(expected_df, "*")
    assert stage(spark, docs_df.limit(0), larger_dir).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "a"), (2, "b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    executed_stages, failing_stages = [], {"second"}

    def make_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            executed_stages.append(name)
            suffix_expr = (
                "IF(doc_id = 2, raise_error('stopped midway'), '')"
                if name in failing_stages
                else f"' {name}'"
            )
            return docs_df.selectExpr("doc_id", f"concat(text, {suffix_expr}) AS text")

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage(name) for name in ("first", "second", "third")],
    )
    run = partial(corpus_pipeline.run, spark, str(tmp_path), tmp_path / "out")
    with pytest.raises(Exception, match="stopped midway"):
        run()
    assert [path.name for path in (tmp_path / "out").glob("[!_.]*")] == ["first"]

    failing_stages.clear()
    with pytest.raises(FileExistsError, match="earlier run"):
        run()
    expected = [(1, "a first second third"), (2, "b first second third")]
    for _ in range(2):
        assert collect_sorted_tuples(run(resume=True), "doc_id", "text") == expected
    assert executed_stages == ["first", "second", "second", "third"]


def test_empty_corpus_runs_through_all_stages(spark, larger_dir, tmp_path):
    pq.write_table(
        pq.read_schema(f"{larger_dir}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{larger_dir}/{name}.parquet", tmp_path)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        pieces_df.columns
    )
