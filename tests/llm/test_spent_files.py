"""Operators of many steps delete the shuffle files of finished steps before they go on."""

import time
from datetime import datetime, timedelta

import pytest

from logloom.llm import line_dedup


def shuffles_on_disk(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {int(name.split("_")[1]) for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def watch(spark, monkeypatch, module, step):
    """Run ``step`` of ``module`` once few new shuffles are on disk, or after a while; returns those left."""
    before = max(shuffles_on_disk(spark), default=-1)
    function, left = getattr(module, step), []

    def watched(*args):
        until = time.monotonic() + 5
        while True:
            left[:] = [n for n in shuffles_on_disk(spark) if n > before]
            if not left or time.monotonic() > until:
                return function(*args)
            time.sleep(0.2)

    monkeypatch.setattr(module, step, watched)
    return left


@pytest.mark.parametrize("module, operator, last_step", [(line_dedup, "repeated_lines", "_within_one_edit")])
def test_files_of_finished_steps_are_deleted(spark, monkeypatch, module, operator, last_step):
    words = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join([*words[i % 5 :], f"end{i % 3}"])) for i in range(30)], "doc_id long, text string")
    left = watch(spark, monkeypatch, module, last_step)
    assert getattr(module, operator)(docs).count() >= 25
    assert len(left) <= 4, left
