"""CSV exports round-trip through the declared schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from shoplytics.sources import read_csv_table, write_table

SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def test_quoted_csv_round_trip(spark):
    # made-up names with commas, quotes, accents and a line break
    rows = [('Crème "Solaire", 50ml', None, ["a", "b"]), ("plain\nsecond line", None, [])]
    df = spark.createDataFrame(rows, SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="shoplytics-io-"), "t")
    write_table(df, out, fmt="csv")
    back = read_csv_table(spark, out, SCHEMA, multi_line=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_latin1_csv(spark):
    folder = tempfile.mkdtemp(prefix="shoplytics-io-")
    path = os.path.join(folder, "latin1.csv")
    with open(path, "wb") as fh:
        fh.write("name,amount,tags\n".encode())
        fh.write('"Après-soleil",12.50,"[""x""]"\n'.encode("latin-1"))
        fh.write("Bad,not-a-number,\n".encode("latin-1"))
    back = read_csv_table(spark, path, SCHEMA, encoding="ISO-8859-1").collect()
    assert back[0]["name"] == "Après-soleil" and str(back[0]["amount"]) == "12.50" and back[0]["tags"] == ["x"]
    assert back[1]["amount"] is None
