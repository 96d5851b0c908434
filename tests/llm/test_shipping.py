"""Test jobs that broadcast models and automata to workers without the package installed. All texts are synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import shelfrank
from tests.llm.corpus import generate_text

APPLICATION_SCRIPT = """
import sys
from importlib.util import find_spec

sys.path.insert(0, sys.argv[1])

from shelfrank.llm import queries
from shelfrank.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
print(spark.sparkContext.parallelize([0], 1).map(lambda _: find_spec("shelfrank") is None).first())
for job in (queries.benchmark_matches, queries.tokenizer_alignment, queries.language_model_scores):
    print(len(job(spark, ".").collect()))
"""


def test_broadcasts_deserialize_on_workers_without_package(tmp_path):
    texts = [generate_text(seed, 40) + " shared" for seed in range(6)]
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": ["shared"]}), tmp_path / "benchmark.parquet"
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(shelfrank.__file__).parents[1]),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split() == ["True", "6", "6", "6"], result.stderr[-3000:]
