"""Jobs on all sales lines leave rows in the files' order, and gather only those that must meet."""

import datetime
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandcast.columns import SALES_SCHEMA, WEATHER_EXPORT_SCHEMA
from demandcast.operators import copies
from demandcast.plans import incremental, preparation, products, splits
from demandcast.session import OUTPUT_DIR_CONF, output_path
from demandcast.sources import sinks

FILES, ROWS = 4, 500


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up sales in four files; the first line of each also stands in the next one."""
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    day = datetime.date(2023, 1, 2)
    line = lambda i: (i, day, f"{i % 24:02d}:05:09", 1, 3, "Quay", i % 7, 2.5, "Tea", "Leaf", f"Tea {i % 7}")
    for f in range(FILES):
        rows = [line(i) for i in range(f * ROWS, (f + 1) * ROWS)] + [line(max(f - 1, 0) * ROWS)]
        spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "shop_sales.parquet"))
    hours = [(f"2023-01-02T{h:02d}:00", "1.5", "0", "0", 10.0, "3") for h in range(24)]
    spark.createDataFrame(hours, WEATHER_EXPORT_SCHEMA).write.parquet(str(tmp_path / "weather_hourly.parquet"))
    yield str(tmp_path)
    spark.conf.unset(OUTPUT_DIR_CONF)


def _sources_per_file(spark, table) -> list[int]:
    """For each large file of ``table``, from how many of the input files its rows are."""
    source = F.floor(F.col("transaction_id") / ROWS)
    files = table.groupBy(F.input_file_name()).agg(F.count_distinct(source).alias("n"), F.count("*").alias("rows"))
    return [r["n"] for r in files.where("rows > 20").collect()]


def test_split_parts_are_written_where_the_rows_are(spark, tables):
    split = splits.build_transaction_split(spark, tables)
    assert split.count() == FILES * (ROWS + 1)
    assert split.where("split = 'test'").count() == 401
    # A file may hold one line from the file before.
    assert max(_sources_per_file(spark, split)) <= 2


def test_saved_split_is_compressed_well(spark, tables):
    folder = splits.build_transaction_split(spark, tables).inputFiles()[0].removeprefix("file://")
    columns = pq.ParquetFile(folder).metadata.row_group(0)
    assert {columns.column(i).compression for i in range(columns.num_columns)} == {"ZSTD"}


@pytest.mark.parametrize("job", [preparation.dedupe_sales_lines, products.repair_sales_lines])
def test_only_repeated_lines_are_gathered(spark, tables, job):
    table = job(spark, tables)
    assert sorted(r[0] for r in table.select("transaction_id").collect()) == list(range(FILES * ROWS))
    assert set(_sources_per_file(spark, table)) == {1}


def test_merged_batch_is_staged_where_the_rows_are(spark, tables):
    merged = incremental.merge_sales_batch_upsert(spark, tables)
    assert sorted(r[0] for r in merged.select("transaction_id").collect()) == list(range(FILES * ROWS))
    staged = spark.read.parquet(output_path(spark, tables, "deliveries/sales_upsert/staging/batch=0"))
    assert set(_sources_per_file(spark, staged)) == {1}


def test_many_repeated_ids_give_the_same_rows(spark, tables, monkeypatch):
    few = preparation.dedupe_sales_lines(spark, tables)
    monkeypatch.setattr(copies, "MOST_SENT", 0)
    many = preparation.dedupe_sales_lines(spark, tables)
    assert few.exceptAll(many).isEmpty() and many.count() == FILES * ROWS


def test_ids_are_counted_in_bounded_tasks(spark, monkeypatch):
    """No task holds more ids when there are more of them, also where one id has most of the rows."""
    monkeypatch.setattr(copies, "IDS_PER_TASK", 100)
    ids = spark.range(2000).select(F.when(F.col("id") % 100 == 7, 7).otherwise(F.col("id")).alias("transaction_id"))
    hot = spark.range(3000).select(F.lit(11).cast("long").alias("transaction_id"))
    before_sending = lambda df: df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    found = copies.repeated_ids(ids)
    assert "partial_count" not in before_sending(found)
    assert found.rdd.getNumPartitions() == 20
    assert [r[0] for r in found.collect()] == [7]
    both = copies.repeated_ids(ids.union(hot))
    assert "partial_count" in before_sending(both)
    assert sorted(r[0] for r in both.collect()) == [7, 11]


def test_null_ids_and_invalid_copies(spark, tmp_path):
    """Rows without an id count as copies of each other; ids repeated only in the source change nothing."""
    rows = spark.createDataFrame([(None, 1), (None, 1), (1, 2), (2, 3), (2, 3)], "transaction_id long, x int")
    source = rows.union(spark.createDataFrame([(1, 2), (3, 4), (3, 4)], rows.schema))
    for ids in (None, source):
        got = copies.one_row_per_id(rows, str(tmp_path / "ids"), ids).collect()
        assert sorted((r[0] or 0, r[1]) for r in got) == [(0, 1), (1, 2), (2, 3)]


def test_csv_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    sinks.write_csv_table(spark.range(95).coalesce(1), str(tmp_path / "csv"))
    assert len(glob.glob(f"{tmp_path}/csv/*.csv")) == 10
    assert sinks.read_csv_table(spark, str(tmp_path / "csv"), "id long").count() == 95


def test_stored_lines_are_not_parsed_again(spark, tables):
    parsed = preparation.landed_sales(spark, tables)
    stored = preparation.land_sales_lines(spark, tables)
    spark.conf.set(preparation.REUSE_ENRICHED_CONF, "true")
    try:
        again = preparation.landed_sales(spark, tables)
    finally:
        spark.conf.unset(preparation.REUSE_ENRICHED_CONF)
    assert sorted(again.inputFiles()) == sorted(stored.inputFiles())
    assert again.columns == parsed.columns and sorted(again.collect()) == sorted(parsed.collect())


@pytest.mark.parametrize("job", [incremental.merge_sales_batch_upsert, products.repair_sales_lines])
def test_repeated_ids_are_found_without_parsing_lines(spark, tables, monkeypatch, job):
    find, plans = copies.repeated_ids, []

    def noted(ids):
        plans.append(ids._jdf.queryExecution().optimizedPlan().toString())
        return find(ids)

    monkeypatch.setattr(copies, "repeated_ids", noted)
    job(spark, tables)
    assert len(plans) == 1 and "RLIKE" not in plans[0]
