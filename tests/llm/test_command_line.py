from civiclake.llm.__main__ import main
from tests.llm.corpus import read_sample_rows


def test_runs_job_by_name_and_writes_output(spark, small_dir, tmp_path):
    main(["token_counts", "--data", small_dir, "--output", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == len(
        read_sample_rows(small_dir)
    )
