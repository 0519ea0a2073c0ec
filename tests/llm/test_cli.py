"""Tests for the corpus job CLI."""

import pytest

from slatewright.llm import cli
from slatewright.session import shared_dir
from slatewright.sources.folders import list_names
from tests.llm.samples import collect_by_id, make_documents_df


def test_rerun_supersedes_output_and_cleans_up_intermediate_tables(spark, tmp_path):
    make_documents_df(spark, ["a\nb\nc", "a\nb\nc\nd", None]).write.parquet(
        f"{tmp_path}/in/documents.parquet"
    )
    argv = ["line-dedup", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    names_before = set(list_names(spark, shared_dir(spark)))
    first, second = (
        cli.run(spark, **vars(cli.build_parser().parse_args(argv)))["line-dedup"]
        for _ in range(2)
    )
    assert collect_by_id(spark.read.parquet(*second.current), "text") == {
        0: "a\nb\nc",
        1: "d",
        2: None,
    }
    assert second.superseded == first.current
    assert set(list_names(spark, shared_dir(spark))) == names_before


@pytest.mark.parametrize(
    "line",
    [[], ["quality", "--input", "in"], ["unknown", "--input", "in", "--output", "out"]],
)
def test_rejects_incomplete_or_unknown_command(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line)
    assert "usage:" in capsys.readouterr().err
