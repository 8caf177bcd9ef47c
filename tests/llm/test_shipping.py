"""Test that operators that broadcast a model run on executors that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import jobtide

# Only the driver has the package on sys.path. The input texts are synthetic test data.
DRIVER_SCRIPT = """
import sys
from importlib.util import find_spec

sys.path.insert(0, sys.argv[1])

from pyspark.sql import SparkSession

from jobtide.llm.language import LanguageProfiles, identify_languages
from jobtide.llm.lm_scoring import score_texts
from jobtide.llm.vector_dedup import near_duplicate_vectors

settings = {
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
assert spark.sparkContext.parallelize([0], 1).map(lambda _: find_spec("jobtide") is None).first()

rows = [(1, "the thing", "en"), (2, "ein pfeil", "de")]
texts = spark.createDataFrame(rows, "doc_id long, text string, label string")
profiles = LanguageProfiles.fit(texts, texts, ["en", "de"])
assert dict(identify_languages(texts, profiles).select("doc_id", "language").collect()) == {1: "en", 2: "de"}
assert [row.n_tokens for row in score_texts(texts, passes=1).collect()] == [3, 3]

rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
assert dict(near_duplicate_vectors(vectors).select("vec_id", "component_id").collect()) == {1: 1, 2: 1, 3: 3}
"""


def test_broadcast_models_run_without_package_on_executors(tmp_path):
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(jobtide.__file__).parents[1]),
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
