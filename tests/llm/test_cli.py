import pytest
from pyspark.errors import AnalysisException

from pitchledger.llm import queries
from pitchledger.llm.cli import main
from tests.llm.corpus import collect_by_doc_id


def test_shows_or_saves_result_without_overwriting(
    spark, tiny_data_dir, tmp_path, capsys
):
    args = ["document_licenses", "--data", tiny_data_dir]
    output_dir = f"{tmp_path}/licences"
    main(args)
    assert "license_kind" in capsys.readouterr().out
    main([*args, "--save", output_dir])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main([*args, "--save", output_dir])
    assert collect_by_doc_id(spark.read.parquet(output_dir)) == collect_by_doc_id(
        queries.document_licenses(spark, tiny_data_dir)
    )
