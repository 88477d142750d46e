import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatebook import scratch
from gatebook.sources import storage
from tests.llm.corpus import make_documents_df


class StubStages:
    """Two stub stages that record their calls. The second fails when ``broken`` is set."""

    def __init__(self):
        self.ran = []
        self.working_files = []
        self.broken = False

    def keep_texts(self, spark, docs_df, data_dir):
        self.ran.append("keep_texts")
        staged_df = scratch.stage(docs_df.dropna(subset="text"))
        self.working_files += staged_df.inputFiles()
        return staged_df

    def capitalize(self, spark, docs_df, data_dir):
        self.ran.append("capitalize")
        text_col = (
            F.raise_error("stopped").cast("string") if self.broken else F.upper("text")
        )
        return docs_df.withColumn("text", text_col)


@pytest.fixture
def stages(monkeypatch):
    stages = StubStages()
    named_stages = [
        ("keep_texts", stages.keep_texts),
        ("capitalize", stages.capitalize),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", named_stages)
    return stages


@pytest.fixture
def run(spark, tmp_path, stages):
    for name in ("documents", "benchmark"):
        make_documents_df(spark, [(1, "one"), (2, None)]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def run_and_collect_texts():
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/results")
        return sorted(row.text for row in result_df.collect())

    return run_and_collect_texts


def test_rerun_resumes_from_failed_stage(stages, run):
    stages.broken = True
    with pytest.raises(Exception, match="stopped"):
        run()
    stages.broken = False
    assert run() == run() == ["ONE"]
    assert stages.ran == ["keep_texts", "capitalize", "capitalize"]


@pytest.mark.parametrize(
    "table, texts", [("documents", ["ONE", "TWO"]), ("benchmark", ["ONE"])]
)
def test_changed_input_reruns_all_stages(spark, tmp_path, stages, run, table, texts):
    run()
    make_documents_df(spark, [(3, "two")]).write.mode("append").parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert run() == texts
    assert stages.ran == ["keep_texts", "capitalize"] * 2


def test_scratch_tables_are_deleted_after_stage_completes(spark, stages, run):
    assert run() == ["ONE"]
    assert stages.working_files
    assert not any(storage.exists(spark, file) for file in stages.working_files)


def test_stage_that_drops_all_rows_passes_empty_table_downstream(
    spark, tmp_path, stages
):
    docs_df = make_documents_df(spark, [(1, None)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.dtypes, result_df.collect()) == (docs_df.dtypes, [])
