import pytest

from vicinal.llm.__main__ import main


def test_runs_job_by_name_and_rejects_existing_output(spark, data_dir, tmp_path):
    argv = ["host_quality_rules", data_dir, "--output", f"{tmp_path}/judged"]
    main(argv)
    n_docs = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/judged").count() == n_docs
    with pytest.raises(FileExistsError):
        main(argv)
