from tests.llm.corpora import make_numbered_rows
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import __main__ as command_line


def test_cli_runs_named_query_and_writes_output(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(make_numbered_rows("a short text", None))
    output_path = str(tmp_path / "out")
    command_line.main(
        ["document_fingerprints", "--inputs", str(tmp_path), "--output", output_path]
    )
    result = spark.read.parquet(output_path)
    assert collect_sorted_tuples(result, "doc_id", "anchors.position") == [
        (0, [0]),
        (1, []),
    ]
