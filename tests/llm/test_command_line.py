from tests.compare import assert_same_rows
from wattledger.llm.__main__ import main
from wattledger.llm.queries import benchmark_decontamination


def test_cli_runs_operator_and_writes_result(spark, data_dir, tmp_path):
    main(["benchmark_decontamination", "--data", data_dir, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        benchmark_decontamination(spark, data_dir),
    )
