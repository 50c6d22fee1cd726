import pytest

from tests.comparing import assert_same_rows, collect_rows
from tonesift.llm import queries
from tonesift.llm.__main__ import main


def test_writes_query_result_to_output_path(spark, generated_dir, tmp_path):
    main(["license_scan", generated_dir, str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        collect_rows(queries.license_scan(spark, generated_dir)),
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "perplexity_filter" in capsys.readouterr().out
