"""Small builders for hand-made planar inputs."""

import os
import re

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINES = T.StructType(
    [T.StructField("shape_id", T.StringType()), T.StructField("points", T.ArrayType(POINT))]
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def parse_lines(text: str):
    """'0 0, 10 0; 4 1, 4 8' -> [[(0, 0), (10, 0)], [(4, 1), (4, 8)]]"""
    out = []
    for line in text.split(";"):
        pts = []
        for p in line.split(","):
            x, y = p.split()
            pts.append((float(x), float(y)))
        out.append(pts)
    return out


def lines_df(spark, text: str):
    rows = [(f"{i:03d}", [{"x": x, "y": y} for x, y in pts]) for i, pts in enumerate(parse_lines(text))]
    return spark.createDataFrame(rows, LINES)


def shuffles(df) -> list[str]:
    """The columns of every shuffle in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return re.findall(r"Exchange (?:hash|range)partitioning\(([^\n]*)", plan)
