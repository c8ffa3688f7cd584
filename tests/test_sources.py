"""JSON Lines reading with lineage, clustered layout statistics and per-currency thresholds."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from paysift.sources.feeds import read_json_feed, with_lineage
from paysift.sources.tables import file_layout, write_clustered


def test_json_feed_keeps_broken_lines_and_lineage(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # A made-up file whose second line is deliberately cut.
    (folder / "transactions_00001_x.json").write_text('{"transaction_id": "t1", "amount": 12.5}\n{"transaction_id": "t2", "amo\n')
    schema = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("amount", T.StringType())])
    df = with_lineage(read_json_feed(spark, str(folder), schema), ingested_at=dt.datetime(2024, 3, 1))
    rows = sorted(df.collect(), key=lambda r: r["_corrupt_record"] or "")
    assert rows[0]["transaction_id"] == "t1" and rows[0]["_corrupt_record"] is None
    assert rows[1]["_corrupt_record"].startswith('{"transaction_id": "t2"')
    assert {r["_source_file"] for r in rows} == {"transactions_00001_x.json"}
    assert all(r["_ingested_at"] == dt.datetime(2024, 3, 1) for r in rows)


def test_clustered_files_cover_narrow_ranges(spark, tmp_path):
    df = spark.range(0, 20000).select(
        (F.col("id") % 30).cast("int").alias("day"), F.format_string("M-%04d", F.col("id") % 500).alias("merchant")
    )
    dest = str(tmp_path / "clustered")
    write_clustered(df, dest, ["day", "merchant"], rows_per_file=1000)
    layout = file_layout(spark, dest, ["day", "merchant"]).collect()
    assert len(layout) >= 15 and sum(r["n_rows"] for r in layout) == 20000
    one_day = [r for r in layout if r["min_day"] <= 7 <= r["max_day"]]
    assert len(one_day) <= 3


def test_a_day_or_a_merchant_opens_few_files_of_the_fact_table(spark, data_dir):
    from paysift.plans.star import write_clustered_fact
    from paysift.session import warehouse_dir

    root = f"{data_dir}/sf0.01"
    fact = write_clustered_fact(spark, root, rows_per_file=150)
    layout = spark.read.parquet(f"{warehouse_dir(spark, root)}/fact_transactions_clustered_layout").collect()
    assert len(layout) >= 50 and sum(r.n_rows for r in layout) == fact.count()

    def share(column, value):
        return sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in layout) / len(layout)

    days = [share("date_key", r.date_key) for r in fact.select("date_key").distinct().collect()]
    merchants = [share("merchant_key", r.merchant_key) for r in fact.select("merchant_key").distinct().collect()]
    assert sum(days) / len(days) < 0.25 and sum(merchants) / len(merchants) < 0.25
    (largest,) = fact.groupBy("merchant_key").count().orderBy(F.desc("count")).limit(1).collect()
    assert share("merchant_key", largest.merchant_key) < 0.4
