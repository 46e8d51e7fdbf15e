"""Test the command-line interface for corpus queries."""

import pytest
from pyspark.errors import AnalysisException

from claimloom.llm.__main__ import main
from tests.helpers import assert_rows_equal
from tests.llm.corpus import write_corpus


def test_writes_query_result_and_refuses_to_overwrite_output(spark, tmp_path):
    args = [
        "page_main_texts",
        "--input",
        write_corpus(tmp_path, ["a &amp; b"]),
        "--output",
        f"{tmp_path}/out",
    ]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(0, None, "a & b", 5)])
