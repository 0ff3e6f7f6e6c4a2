import numpy as np
import pytest
from pyspark.sql import functions as F


def _vectors(spark, n=400, seed=3):
    rnd = np.random.default_rng(seed)
    base = rnd.normal(size=(n, 5)) @ rnd.normal(size=(5, 5))
    base[:, 4] = 7.0
    rows = [(f"A-{i}", [float(x) for x in base[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "ID string, cluster_features array<double>"), base


def test_clustering_tasks_grow_in_number_not_in_size(spark, small_dir, scratch, monkeypatch):
    from tabstudy.plans import study
    rows = study.Study(spark, small_dir, out_dir=scratch).cluster_rows()
    monkeypatch.setattr(study, "ROWS_PER_FIT_TASK", 100)
    spread = study.Study(spark, small_dir, out_dir=scratch).cluster_rows()
    assert "repartition" in spread._jdf.queryExecution().toString().lower()
    assert spread.rdd.getNumPartitions() > 5
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, rows.collect()))
