"""Tests for erasure and replay, which rewrite data in place. All IDs and corrupt lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.plans.erasure import erase
from skyledger.plans.feed_repair import replay
from skyledger.plans.maintenance import append_delivery
from skyledger.sinks import bookings, quarantine, rewrite
from skyledger.sinks.csv import read_quarantine
from skyledger.sources.tables import read_bookings
from tests.builders import make_feed_line, make_dataframe, make_line_rows
from tests.compare import assert_rows_equal

ERASED_UCI = "gone.*" + "x" * 40
JULY_ARRIVAL = {"arrival_datetime": "2019-07-01T10:00:00Z"}
RETAINED_LINES = [f"cut {ERASED_UCI[:-1]}", ERASED_UCI.upper(), "gone"]
LINES = [
    f"cut «{ERASED_UCI}» off",
    *RETAINED_LINES,
    *(make_feed_line(passenger_uci=uci) for uci in (ERASED_UCI, "stays", None)),
    make_feed_line(passenger_uci=ERASED_UCI, arrival_datetime="TBD"),
    make_feed_line(passenger_uci=ERASED_UCI, arrival_datetime="2019-05-01T10:00:00Z"),
    make_feed_line(passenger_uci="july", **JULY_ARRIVAL),
]


@pytest.fixture
def stores(spark, tmp_path) -> tuple[str, str]:
    paths = str(tmp_path / "bookings"), str(tmp_path / "quarantine")
    append_delivery(
        make_dataframe(spark, "booking_lines", make_line_rows(LINES)), *paths
    )
    return paths


def inject_partial_write_failure(
    patch: pytest.MonkeyPatch, module, writer_name: str
) -> None:
    """Patch a writer to write only one row and then raise, simulating a crash mid-write."""
    original_write = getattr(module, writer_name)

    def write_and_fail(df, *args, **kwargs) -> None:
        original_write(df.limit(1), *args, **kwargs)
        raise OSError("machine lost")

    patch.setattr(module, writer_name, write_and_fail)


def read_all_stored_text(root_dir: Path) -> str:
    parquet_contents = [
        str(pq.ParquetFile(file).read().to_pylist())
        for file in root_dir.rglob("*.parquet")
    ]
    return "".join(
        [
            *parquet_contents,
            *(file.read_text("utf-8") for file in root_dir.rglob("*.csv")),
        ]
    )


@pytest.mark.parametrize(
    "stop",
    [
        (rewrite, "write_table"),
        (bookings, "write_partitioned"),
        (quarantine, "write_csv"),
    ],
    ids=["journal", "table", "quarantine"],
)
def test_erasure_recovers_from_partial_write_and_removes_id_from_all_files(
    spark, tmp_path, stores, stop
):
    requests_df = make_dataframe(
        spark,
        "erasure_requests",
        [{"passenger_uci": uci} for uci in (ERASED_UCI, " ", None)],
    )
    july_mtimes = {
        (file, file.stat().st_mtime_ns)
        for file in tmp_path.glob("*/*2019-07-01/*.parquet")
    }
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="machine lost"
    ):
        inject_partial_write_failure(patch, *stop)
        erase(requests_df, *stores)
    erase(requests_df, *stores)

    passengers_df = read_bookings(spark, stores[0]).select("passenger_uci")
    assert_rows_equal(passengers_df, [("stays",), (None,), ("july",)])
    assert_rows_equal(
        read_quarantine(spark, stores[1]).select("raw_line"), zip(RETAINED_LINES)
    )
    assert ERASED_UCI not in read_all_stored_text(tmp_path)
    assert july_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in july_mtimes
    )


def test_replay_recovers_from_partial_write_and_is_idempotent(spark, stores):
    attempts = [
        (1, "still cut"),
        (1, make_feed_line()),
        (1, make_feed_line(passenger_uci="later")),
    ]
    attempts += [(2, " "), (5, make_feed_line(passenger_uci="never quarantined"))]
    rows = [
        dict(repair_id=n, line_id=line_id, raw_line=line)
        for n, (line_id, line) in enumerate(attempts)
    ]
    repairs_df = make_dataframe(spark, "repaired_lines", rows)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="machine lost"
    ):
        inject_partial_write_failure(patch, quarantine, "write_csv")
        replay(repairs_df, *stores)
    assert replay(repairs_df, *stores)[0].rows == 0

    passengers_df = read_bookings(spark, stores[0]).select("passenger_uci")
    assert_rows_equal(
        passengers_df,
        zip([ERASED_UCI, ERASED_UCI, ERASED_UCI, "stays", None, "july", "A"]),
    )
    quarantined_df = read_quarantine(spark, stores[1]).select("line_id", "raw_line")
    assert_rows_equal(quarantined_df, enumerate(RETAINED_LINES, 2))
