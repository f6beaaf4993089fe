"""Tests that erasure physically deletes the listed customers and leaves other data unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill import cli
from moodmill.plans.projection import literal_table
from moodmill.store.erasure import erase_customers

ERASURE_CUSTOMER_IDS = ["C1", "C1", 'odd"id', "\u00e9", "7", "nobody", None]
# Synthetic payloads; several are intentionally truncated or corrupted.
PAYLOADS_TO_ERASE = [
    b'{"customer_id":"C1"}',
    b'{"customer_id":"\\u00431"}',
    b'{"customer_id":7}',
    b'{"text":"cut","customer_id":"C1"',
    b'\xff"x"C1"\xfe',
    b'["odd"id"]',
    '["\u00e9"]'.encode(),
]
OTHER_CUSTOMER_PAYLOADS = [
    b'{"customer_id":"c1"}',
    b'{"customer_id":"C10","text":"C1"}',
]
UNATTRIBUTED_PAYLOADS = [
    b'{"text":"C1"}',
    b'{"customer_id":"C1',
    b'C1"',
    b'["\xe9"]',
    b"",
    None,
]


def _write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def _read_all_parquet_rows(folder):
    """Read the rows of all Parquet files under `folder`, including hidden files."""
    files = (path for path in folder.rglob("*") if path.is_file())
    tables = (
        pq.ParquetFile(path).read()
        for path in files
        if path.read_bytes()[:4] == b"PAR1"
    )
    return sorted((row for table in tables for row in table.to_pylist()), key=repr)


@pytest.fixture
def folders(tmp_path):
    store = tmp_path / "store"
    archive = tmp_path / "archive"
    payloads = PAYLOADS_TO_ERASE + OTHER_CUSTOMER_PAYLOADS + UNATTRIBUTED_PAYLOADS
    _write_parquet(
        store / "a/mixed.parquet",
        customer_id=["C1", "C2", None, "C1 "],
        note=[1, 2, 3, 4],
    )
    _write_parquet(store / "b/all gone.parquet", customer_id=["C1", "C1"], note=[5, 5])
    _write_parquet(store / "b/spared.parquet", customer_id=["C3"], note=[6])
    _write_parquet(
        archive / "part.parquet", record_id=[1] * len(payloads), value=payloads
    )
    return store, archive


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_erases_only_listed_customers(spark, folders, monkeypatch, broadcast_rows):
    monkeypatch.setattr("moodmill.plans.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    store, archive = folders
    unaffected_inode = (store / "b/spared.parquet").stat().st_ino
    customers_df = literal_table(
        spark,
        [(customer_id,) for customer_id in ERASURE_CUSTOMER_IDS],
        "customer_id string",
    )
    first_run, second_run = (
        erase_customers(customers_df, str(store), [str(archive)]) for _ in range(2)
    )

    assert first_run == {
        str(store): (3, 4, 1),
        str(archive): (len(PAYLOADS_TO_ERASE), 8, len(UNATTRIBUTED_PAYLOADS)),
    }
    assert second_run == {
        path: counts._replace(n_erased=0) for path, counts in first_run.items()
    }
    assert sorted(row["note"] for row in _read_all_parquet_rows(store)) == [2, 3, 4, 6]
    assert {row["value"] for row in _read_all_parquet_rows(archive)} == {
        *OTHER_CUSTOMER_PAYLOADS,
        *UNATTRIBUTED_PAYLOADS,
    }
    assert (store / "b/spared.parquet").stat().st_ino == unaffected_inode


def test_missing_archive_raises_before_modifying_data(spark, folders, tmp_path):
    store, archive = folders
    _write_parquet(tmp_path / "list.parquet", customer_id=["C1"])
    command = ["erase", f"{tmp_path}/list.parquet", str(store), str(archive)]
    with pytest.raises(FileNotFoundError):
        cli.main([*command, f"{tmp_path}/absent"])
    assert len(_read_all_parquet_rows(store)) == 7
    cli.main(command)
    assert len(_read_all_parquet_rows(store)) == 4
