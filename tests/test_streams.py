"""Stream jobs stopped and restarted on the same checkpoint: the result after
the restart equals the batch result, with no row lost or repeated."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from mercata.plans import retention
from mercata.streaming.jobs import (
    hourly_meter_means,
    ingest_invoice_lines,
    invoice_lines_stream_ingest,
    per_batch_folders,
    read_batches,
    stream_forecast_quality,
    stream_hourly_meter_means,
)
from table_helpers import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.toPandas().itertuples(index=False))


def test_invoice_ingest_survives_a_restart(spark):
    source = pq.read_table(os.path.join(data_dir("odd"), "invoice_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="invoice-stream-src-")
    out = tempfile.mkdtemp(prefix="invoice-stream-out-")
    checkpoint = tempfile.mkdtemp(prefix="invoice-stream-ckpt-")
    n = source.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [source.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]

    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(folder, f"invoice_lines_part{i}.parquet"))
    first = ingest_invoice_lines(spark, folder, f"{out}/table", checkpoint, files_per_batch=1)
    first_rows = first.count()

    # Restart on the same checkpoint after two more files arrive, then once
    # more with nothing new.
    for i in (2, 3):
        pq.write_table(parts[i], os.path.join(folder, f"invoice_lines_part{i}.parquet"))
    ingest_invoice_lines(spark, folder, f"{out}/table", checkpoint, files_per_batch=1)
    final = ingest_invoice_lines(spark, folder, f"{out}/table", checkpoint, files_per_batch=1)

    batch = retention.invoice_lines_ingest(spark, data_dir("odd")).distinct()
    assert 0 < first_rows <= final.count()
    assert _rows(final.select(*batch.columns)) == _rows(batch)


def _as_folders(spark, name, tables):
    """A data folder in which every table is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="table-folders-")
    for table in tables:
        spark.read.parquet(os.path.join(data_dir(name), f"{table}.parquet")).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_invoice_lines_stream_from_a_folder_of_files(spark):
    got = invoice_lines_stream_ingest(spark, _as_folders(spark, "odd", ["invoice_lines"]))
    assert _rows(got) == _rows(retention.invoice_lines_ingest(spark, data_dir("odd")).distinct().select(*got.columns))


def test_meter_readings_stream_from_a_folder_of_files(spark):
    keys = ["meter_id", "hour_start"]
    whole, got = (
        stream_hourly_meter_means(spark, folder).toPandas().sort_values(keys).reset_index(drop=True)
        for folder in (data_dir("odd"), _as_folders(spark, "odd", ["meter_readings"]))
    )
    assert len(got) and got[keys + ["readings"]].equals(whole[keys + ["readings"]])
    assert np.allclose(got["mean_power"], whole["mean_power"], rtol=1e-12, atol=1e-12, equal_nan=True)


def test_store_sales_stream_from_a_folder_of_files(spark):
    whole, got = (
        stream_forecast_quality(spark, folder).toPandas().sort_values("Date").reset_index(drop=True)
        for folder in (data_dir("sf0.01"), _as_folders(spark, "sf0.01", ["store_sales"]))
    )
    assert len(got) and got[["Date", "rows", "alert"]].equals(whole[["Date", "rows", "alert"]])
    assert np.allclose(got["smape_7d"], whole["smape_7d"], rtol=1e-12)


def test_hourly_meter_means_survive_a_restart(spark):
    source = pq.read_table(os.path.join(data_dir("odd"), "meter_readings.parquet"))
    folder = tempfile.mkdtemp(prefix="meter-stream-src-")
    out = tempfile.mkdtemp(prefix="meter-stream-out-")
    checkpoint = tempfile.mkdtemp(prefix="meter-stream-ckpt-")
    n = source.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = [source.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]

    pq.write_table(parts[0], os.path.join(folder, "meter_readings_part0.parquet"))
    hourly_meter_means(spark, folder, f"{out}/partials", checkpoint, files_per_batch=1)
    for i in (1, 2):
        pq.write_table(parts[i], os.path.join(folder, f"meter_readings_part{i}.parquet"))
    hourly_meter_means(spark, folder, f"{out}/partials", checkpoint, files_per_batch=1)
    final = hourly_meter_means(spark, folder, f"{out}/partials", checkpoint, files_per_batch=1)

    # Partial sums add up in batch order, so means agree to rounding.
    keys = ["meter_id", "hour_start"]
    whole = stream_hourly_meter_means(spark, data_dir("odd")).toPandas().sort_values(keys).reset_index(drop=True)
    got = final.toPandas()[list(whole.columns)].sort_values(keys).reset_index(drop=True)
    assert got[keys + ["readings"]].equals(whole[keys + ["readings"]])
    assert np.allclose(got["mean_power"], whole["mean_power"], rtol=1e-12, atol=1e-12, equal_nan=True)


def test_half_written_batch_is_written_again(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    # What a crash leaves while files move into place: one of them, and no success marker.
    spark.range(3).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/batch_id=0/attempt=a")
    write = per_batch_folders(root, lambda batch, _: batch)
    for batch_id in (0, 0, 1):
        write(spark.range(10), batch_id)
    assert sorted(r.id for r in read_batches(spark, root).collect()) == sorted(2 * list(range(10)))
