"""Tests for streaming jobs: out-of-order data, mid-batch failures and restarts."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyfolio import cli
from tallyfolio.settings import AS_OF
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.versioned import VersionedTable
from tallyfolio.streaming.batches import STATE_SETTINGS
from tallyfolio.streaming.inputs import replay, read_folder_stream
from tallyfolio.streaming.jobs import STREAMED_TABLES, create_job
from tallyfolio.streaming.quotes import DailyQuoteStream, PriceAlertStream
from tallyfolio.streaming.sessions import SessionStream
from tests.builders import (
    make_book,
    make_delivery,
    quote,
    trade,
    values,
    write_parquet,
    write_tables,
)
from tests.compare import assert_same_rows, expected
from tests.odd_tables import make_edge_case_tables

FEED, QUOTES = "raw_operations", "quotes"


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes a new file to a table's landing folder and returns a stream over that folder."""

    def write_landing_file(name: str, rows: list[dict]):
        folder = tmp_path / name
        write_parquet(folder / f"{len(list(folder.glob('*')))}.parquet", name, rows)
        return read_folder_stream(spark, name, str(folder), batch_bytes=1)

    return write_landing_file


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_after_mid_batch_failure(
    spark, odd_dir, tmp_path, land, monkeypatch, name
):
    rows = make_edge_case_tables()
    path = str(tmp_path / "job")
    original_commit = VersionedTable.commit
    for part in range(3):
        streams = [land(table, rows[table][part::3]) for table in STREAMED_TABLES[name]]

    def commit_then_fail_on_second_batch(table, version, *args, **kwargs):
        original_commit(table, version, *args, **kwargs)
        if version == 1:
            table.compact(max_folders=1)
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail_on_second_batch)
        create_job(name, path, Tables(spark, odd_dir), AS_OF).start(
            *streams
        ).awaitTermination()

    job = create_job(name, path, Tables(spark, odd_dir), AS_OF)
    job.start(*streams).awaitTermination()
    assert_same_rows(job.read(), expected(odd_dir, f"stream_{name}"))


def test_replay_runs_multiple_batches_without_leaking_session_config(
    spark, odd_dir, tmp_path
):
    job = DailyQuoteStream(spark, str(tmp_path))
    query = job.start(replay(Tables(spark, odd_dir), QUOTES))
    query.awaitTermination()
    assert job.table.next_version() >= 2 and "rocksdb" in query.lastProgress.json
    assert not STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_backfill_respects_batch_byte_limit(spark, tmp_path):
    for day in range(1, 6):
        write_parquet(
            tmp_path / f"quotes.parquet/{day}.parquet", QUOTES, [quote(day, "A", 1)]
        )
    job = DailyQuoteStream(spark, str(tmp_path / "job"))
    file_size = (tmp_path / "quotes.parquet/1.parquet").stat().st_size
    job.start(
        replay(Tables(spark, str(tmp_path)), QUOTES, batch_bytes=2 * file_size)
    ).awaitTermination()
    assert [
        job.table.added_by(batch).count() for batch in range(job.table.next_version())
    ] == [2, 2, 1]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("trade_candles", "ledger"),
        ("trading_sessions", "messages"),
        ("trading_sessions", "sessions"),
        ("live_positions", "positions"),
        ("price_drop_alerts", "daily-quotes"),
    ],
)
def test_late_correction_reads_only_affected_partition(
    spark, tmp_path, land, monkeypatch, name, table
):
    days = {f"I{month}": f"2024-{month:02d}-15T12:00:00" for month in range(1, 7)}
    rows = {
        FEED: [
            make_delivery(isin, day, figi=isin, date=day) for isin, day in days.items()
        ],
        QUOTES: [quote(1, "I2", 100, dt=day) for day in days.values()],
    }
    late_rows = {
        FEED: [
            make_delivery(
                "I2",
                "2024-02-15 12:10",
                figi="I2",
                date=days["I2"],
                quantity_executed=3,
            )
        ],
        QUOTES: [quote(1, "I2", 200, dt="2024-02-20")],
    }
    instruments = [dict(figi=isin, ticker=isin, isin=isin) for isin in days]
    inputs = {source: rows[source] + late_rows[source] for source in rows}
    data_dir = write_tables(
        tmp_path / "in", instruments=instruments, stock_splits=[], **inputs
    )
    job = create_job(name, str(tmp_path / "job"), Tables(spark, data_dir), AS_OF)
    job.start(
        *[land(source, rows[source]) for source in STREAMED_TABLES[name]]
    ).awaitTermination()

    input_files = []
    original_read = VersionedTable.read

    def read_and_track_files(*args):
        df = original_read(*args)
        input_files.extend(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", read_and_track_files)
        job.start(
            *[land(source, late_rows[source]) for source in STREAMED_TABLES[name]]
        ).awaitTermination()
    assert (
        len(set(re.findall(rf"/{table}/[\d-]+/added/(\S+?)/", " ".join(input_files))))
        == 1
    )
    assert len(list(tmp_path.glob(f"job/{table}/*0/added/part=*"))) > 3
    assert_same_rows(job.read(), expected(data_dir, f"stream_{name}"))


def test_session_spanning_month_boundary_can_be_extended_at_both_ends(
    spark, tmp_path, land
):
    job = SessionStream(spark, str(tmp_path / "job"))
    for times in (["05-31 23:50"], ["06-01 00:20"], ["05-31 23:20", "06-01 00:50"]):
        job.start(
            land(FEED, [make_delivery(time, f"2024-{time}") for time in times])
        ).awaitTermination()
    assert values(job.read(), "session_start", "deliveries") == [
        (datetime(2024, 5, 31, 23, 20), 4)
    ]


def test_late_message_merges_two_sessions(spark, tmp_path, land):
    job = SessionStream(spark, str(tmp_path / "job"))
    job.start(
        land(
            FEED,
            [
                make_delivery("1", "2024-06-03 23:20"),
                make_delivery("2", "2024-06-04 00:20"),
            ],
        )
    ).awaitTermination()
    assert job.read().count() == 2
    job.start(
        land(
            FEED,
            [
                make_delivery("1", "2024-06-03 23:50"),
                make_delivery("2", "2024-06-04 00:20"),
            ],
        )
    ).awaitTermination()
    assert values(job.read(), "session_end", "deliveries", "orders") == [
        (datetime(2024, 6, 4, 0, 20), 3, 2)
    ]


def test_late_quote_retracts_alert(spark, tmp_path, land):
    job = PriceAlertStream(
        str(tmp_path / "job"), make_book(spark, [trade(1, "A", 2, 100)]).spans
    )
    job.start(land(QUOTES, [quote(1, "A", 100), quote(3, "A", 95)])).awaitTermination()
    assert values(job.read(), "loss") == [10]
    job.start(land(QUOTES, [quote(2, "A", 97)])).awaitTermination()
    assert job.read().isEmpty()


def test_cli_resumes_stream_from_previous_run(spark, odd_dir, tmp_path, land):
    path = str(tmp_path / "job")
    command = [
        "stream",
        "settled_ledger",
        "--input",
        odd_dir,
        "--landing",
        str(tmp_path),
        "--output",
        path,
    ]
    land(
        FEED,
        [make_delivery("cancelled", "2024-06-03"), make_delivery("kept", "2024-06-03")],
    )
    cli.main(command)
    land(
        FEED,
        [
            make_delivery("cancelled", "2024-06-04", status="Decline"),
            make_delivery("new", "2024-06-04"),
        ],
    )
    cli.main(command)
    assert values(
        create_job("settled_ledger", path, Tables(spark, odd_dir)).read(), "id"
    ) == ["kept", "new"]
