"""Small labelled tables built inside the tests."""

import random

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabstudy.functions.columns import split_side


def separable_rows(spark, n=600, seed=7):
    """Rows whose class follows two coordinates, with a little label noise and odd rows:
    repeated ids of identical rows are not allowed here, but constant and boolean columns are."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lat, lng = rnd.uniform(25, 49), rnd.uniform(-124, -67)
        label = 2.0 if (lat > 37 and lng > -90) else (0.0 if lat < 28 else 1.0)
        if rnd.random() < 0.05:
            label = 3.0
        rows.append((f"A-{i}", label, lat, lng, bool(rnd.random() < 0.1), 0.0))
    df = spark.createDataFrame(rows, "ID string, label double, Start_Lat double, Start_Lng double, Junction boolean, Flat double")
    df = VectorAssembler(inputCols=["Start_Lat", "Start_Lng", "Junction", "Flat"], outputCol="features").transform(df)
    return df.withColumn("split", split_side(F.col("ID")))


FEATURES = ["Start_Lat", "Start_Lng", "Junction", "Flat"]
