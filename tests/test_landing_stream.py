import datetime as dt
import os
from orderlake.streaming.landing_stream import LandingStream


def _content(rows):
    return ("Order Id,Product Name\n" + "".join(f"{i},P{i}\n" for i in rows)).encode("ISO-8859-1")


def test_csv_folder_stream_lands_new_files_once(spark, tmp_path):
    # Made-up landing folder of CSV files arriving in two waves.
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.csv").write_bytes(_content([1, 2]))
    (folder / "b.csv").write_bytes(_content([3]))
    ledger = spark.createDataFrame([], "id long, batch_id string, source_file string, rows_loaded long, "
                                       "start_ts timestamp, end_ts timestamp, duration_seconds int, status string, "
                                       "error_message string, created_at timestamp")
    out = str(tmp_path / "out")
    stream = LandingStream(spark, str(folder), ledger, out, glob="*.csv", csv_folder=True)
    stream.run_available()
    assert stream.landed().count() == 3
    (folder / "c.csv").write_bytes(_content([4, 5]))
    stream.run_available()
    got = sorted((r["source_file"], r["row_number"], r["order_id"]) for r in stream.landed().collect())
    assert got == [("a.csv", 1, "1"), ("a.csv", 2, "2"), ("b.csv", 1, "3"), ("c.csv", 1, "4"), ("c.csv", 2, "5")]
