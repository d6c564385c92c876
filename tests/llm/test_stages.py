"""A pipeline resumes at its first incomplete stage and never reuses results for different input."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from loanflow.errors import ConfigurationError
from loanflow.llm.core.stages import resume_stages
from tests.llm.support import collect_sorted_rows
from tests.llm.test_pipeline import write_folder


class RecordingPipeline:
    """A three-stage pipeline that records which stages ran. Each appends its name to the text."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data = base_dir / "data"
        self.output = base_dir / "out"
        self.ran = ""
        self.data.mkdir()
        write_folder(self.data, [(1, "x")], [])

    def run(self, failing=None):
        def make_stage(name):
            def stage(spark, docs, data_dir):
                self.ran += name
                suffix = (
                    raise_error("stopped").cast("string")
                    if name == failing
                    else lit(name)
                )
                return docs.withColumn("text", concat("text", suffix))

            return name, stage

        self.ran, stages = "", list(map(make_stage, "abc"))
        return resume_stages(self.spark, stages, str(self.data), str(self.output))

    def texts(self):
        return [
            text
            for (text,) in collect_sorted_rows(
                self.spark.read.parquet(self.run()["c"]), "text"
            )
        ]


@pytest.fixture
def chain(spark, tmp_path):
    return RecordingPipeline(spark, tmp_path)


def test_resumes_failed_run_and_skips_completed_stages(chain):
    with pytest.raises(PySparkException, match="stopped"):
        chain.run(failing="b")
    assert (chain.texts(), chain.ran) == (["xabc"], "bc")
    assert (chain.texts(), chain.ran) == (["xabc"], "")


def test_rerunning_stage_invalidates_downstream_stages(chain):
    Path(chain.run()["b"], "_COMPLETE").unlink()
    assert (chain.texts(), chain.ran) == (["xabc"], "bc")


@pytest.mark.parametrize("rows, texts", [([(1, "y")], ["yabc"]), ([], [])])
def test_changed_input_reruns_all_stages_and_preserves_previous_output(
    chain, rows, texts
):
    previous_path = chain.run()["c"]
    write_folder(chain.data, rows, [])
    assert (chain.texts(), chain.ran) == (texts, "abc")
    assert collect_sorted_rows(chain.spark.read.parquet(previous_path), "text") == [
        ("xabc",)
    ]


def test_rejects_output_inside_input_directory(chain):
    chain.output = chain.data / "out"
    with pytest.raises(ConfigurationError, match="overlaps"):
        chain.run()
