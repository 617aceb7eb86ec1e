import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from basalt.operators.features import assemble_features, coerce_rows
from basalt.operators.ordering import order_by_list, sample_rows, stack, table_diff
from basalt.operators.sales import calendar_join, weekly_quantity
from basalt.plans import catalog
from basalt.sources.files import read_csv, read_lines, read_records, write_csv, write_records
from basalt.session import work_folder


def test_calendar_join_plus_sum_equals_weekly_report(spark):
    d0 = dt.date(2022, 3, 30)
    rows = [(d0 + dt.timedelta(days=i % 40), f"s{i % 3}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "d date, sku string, qty int")
    via_join = (calendar_join(df, "d").groupBy("report_date", "sku")
                .agg(F.sum(F.col("qty").cast("bigint")).alias("total_quantity")))
    direct = weekly_quantity(df, "d", "sku", "qty")
    assert sorted(map(tuple, via_join.collect())) == sorted(map(tuple, direct.collect()))


def test_order_sample_stack_diff(spark):
    df = spark.createDataFrame([("s",), ("a",), ("zz",), ("c",)], "letter string")
    assert [r[0] for r in order_by_list(df, "letter", ["a", "c", "s"]).collect()] == ["a", "c", "s", "zz"]
    ids = spark.range(5000).select(F.col("id").cast("string").alias("id"))
    assert sample_rows(ids, "id", 0.5, 1, limit=10).count() == 10
    a = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert stack([a, b]).count() == 5
    assert sorted(map(tuple, table_diff(a, b).collect())) == [(1, "left"), (3, "right")]


def test_coerce_and_assemble(spark):
    df = spark.createDataFrame([("1", "04-05-22"), ("x", "04-05-22"), ("2", "bad"), (None, None)], "n string, d string")
    got = coerce_rows(df, {"n": T.IntegerType()}, {"d": ["M-d-yy", "M/d/yyyy"]}).collect()
    assert [(r.n, r.d) for r in got] == [(1, dt.date(2022, 4, 5)), (None, None)]
    v = assemble_features(spark.createDataFrame([(1.0, 2.0)], "a double, b double"), ["a", "b"], bias=True)
    assert list(v.first().features) == [1.0, 2.0, 1.0]


def test_text_and_record_round_trips(spark):
    base = work_folder(spark, "io-test")
    df = spark.createDataFrame([("k1", 5, None), ("k,2", None, 1.5)], "key string, n int, x double")
    write_records(df, f"{base}/rec", sep="\t")
    lines = sorted(r.value for r in read_lines(spark, f"{base}/rec").collect())
    assert lines == ["k,2\tnull\t1.5", "k1\t5\tnull"]
    back = read_records(spark, f"{base}/rec", "\t", [("key", T.StringType()), ("n", T.IntegerType()),
                                                    ("x", T.DoubleType())])
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("k1", 5, None), ("k,2", None, 1.5)], key=str)
    write_csv(df, f"{base}/csv", single_file=True)
    csv = read_csv(spark, f"{base}/csv", df.schema)
    assert sorted(map(tuple, csv.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert os.path.isdir(base.replace("file:", "")) or base.startswith("hdfs")


def test_trailing_revenue_from_csv_export_matches_parquet(spark, root):
    from basalt.plans import retail
    from basalt.sources.tables import load
    base = work_folder(spark, "csv-report")
    write_csv(load(spark, root, "retail_orders"), f"{base}/report", single_file=True)
    from_csv = retail.trailing_revenue_report(retail.read_sales_csv(spark, f"{base}/report"))
    from_parquet = retail.trailing_category_revenue(spark, root)
    assert sorted(map(tuple, from_csv.collect()), key=str) == sorted(map(tuple, from_parquet.collect()), key=str)


def test_catalog_writes_one_table_per_tag(spark, root):
    out = f"{tempfile.mkdtemp()}/tags"
    catalog.run(spark, "tagged_records_split", root, out)
    assert {name for name in os.listdir(out) if "=" in name} == {"target=price", "target=quantity"}
    assert spark.read.parquet(out).count() == catalog.JOBS["tagged_records_split"][0](spark, root).count()
