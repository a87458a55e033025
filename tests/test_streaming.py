"""Streaming tests with synthetic data, covering late arrivals, duplicates and checkpoint recovery."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from seatledger.__main__ import main
from seatledger.models import payments
from seatledger.operators.relational import aggregate
from seatledger.plans import streams
from seatledger.sources.landed import stream_landed
from seatledger.staging.payments import clean_objects, stage_transactions
from seatledger.staging.shop import stage_entity
from seatledger.streaming import live_tables
from seatledger.streaming.changes import ChangeTable
from tests.rows import (
    make_charge,
    make_dispute,
    make_landing_df,
    make_hit,
    collect_by_key,
    record,
    make_refund,
    make_shop_order,
    make_transaction,
)

TOTALS_COLUMNS = "fees refunded disputed transactions"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the input directory and runs the query from its checkpoint to completion."""

    def append_and_process(table: str, rows: list[dict], start_query) -> None:
        input_dir = str(tmp_path / "inbox")
        make_landing_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        start_query(stream_landed(spark, input_dir, table)).awaitTermination()

    return append_and_process


@pytest.fixture
def stop_after_next_commit(store, monkeypatch):
    """Return a helper that fails the query after the next table commit, before Spark marks the batch as complete."""

    def commit_and_fail(*args):
        monkeypatch.undo()
        store.commit(*args)
        raise OSError("stopped")

    return lambda: monkeypatch.setattr(store, "commit", commit_and_fail)


def count_last_appended_rows(store, table: str) -> int:
    return store.spark.read.parquet(
        f"{store.path(table)}/{store.current(table).folders[-1]}"
    ).count()


def make_payment_stream_starter(store, orders_df):
    def start_query(stream_df):
        live_tables.log_revisions(stream_df, orders_df, store).awaitTermination()
        return live_tables.maintain_order_totals(store)

    return start_query


def test_upsert_ignores_stale_versions_and_writes_only_changed_keys(store, deliver):
    def start_query(stream_df):
        return live_tables.maintain_shop_records(stream_df, store)

    latest_record = {**record("orders", "a", "2026-07-03"), "payload": None}
    deliver(
        "shop_log",
        [latest_record, *(record("tickets", str(n), v=1) for n in range(20_000))],
        start_query,
    )
    initial_folders = store.current(live_tables.SHOP_RECORDS).folders
    deliver(
        "shop_log",
        [record("orders", "a", "2026-07-02", loaded="2026-08-01"), latest_record],
        start_query,
    )
    assert count_last_appended_rows(store, live_tables.SHOP_RECORDS) == 0
    deliver(
        "shop_log",
        [record("tickets", str(n), loaded="2026-07-09", v=2) for n in range(1000)] * 2,
        start_query,
    )
    assert count_last_appended_rows(store, live_tables.SHOP_RECORDS) == 1000
    assert store.current(live_tables.SHOP_RECORDS).folders[:-2] == initial_folders
    payloads = collect_by_key(
        live_tables.read_shop_records(store), "record_key", "payload"
    )
    assert (len(payloads), payloads["a"], payloads["7"], payloads["1000"]) == (
        20_001,
        None,
        '{"v": 2}',
        '{"v": 1}',
    )


def test_update_among_duplicates_is_written_after_batch_retry(
    store, deliver, monkeypatch
):
    def start_query(stream_df):
        return live_tables.maintain_shop_records(stream_df, store)

    def fail_commit(*_):
        raise OSError("stopped")

    existing_records = [record("tickets", str(n), v=1) for n in range(50)]
    deliver("shop_log", existing_records, start_query)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "commit", fail_commit)
        deliver(
            "shop_log",
            [*existing_records, record("tickets", "7", "2026-07-02", v=2)],
            start_query,
        )
    deliver("shop_log", existing_records, start_query)
    assert store.read(live_tables.SHOP_RECORDS).count() == 51
    assert (
        collect_by_key(live_tables.read_shop_records(store), "record_key", "payload")[
            "7"
        ]
        == '{"v": 2}'
    )


def test_compaction_drops_superseded_rows(spark, store, tmp_path):
    for row_count in (50_000, 3, 2, 3, 1):
        spark.range(row_count).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    counts = ChangeTable(store, "counts", ["id"], max_folders=3)
    counts.follow(aggregate(stream_df, ["id"], "count(*) AS n")).awaitTermination()
    assert (
        collect_by_key(counts.read().filter("n > 1"), "id", "n") == {0: 5, 1: 4, 2: 3}
        and counts.read().count() == 50_000
    )
    assert (
        len(store.current("counts").folders) == 3
        and store.read("counts").count() == 50_000 + 3 + 1
    )


def test_hit_batch_writes_only_affected_sessions(store, deliver):
    for visitors in (range(5000), range(4500, 5500)):
        hits = [make_hit(str(visitor), 1, "2026-03-05T10:00") for visitor in visitors]
        deliver(
            "web_hits",
            hits,
            lambda stream_df: live_tables.maintain_sessions(stream_df, store),
        )
    assert count_last_appended_rows(store, live_tables.SESSIONS) == 1000
    assert collect_by_key(
        live_tables.read_sessions(store).groupBy("hits").count(), "hits", "count"
    ) == {1: 5000, 2: 500}


def test_refund_appends_one_revision_and_one_order_total(spark, store, deliver):
    start_query = make_payment_stream_starter(
        store, stage_entity(make_landing_df(spark, "shop_log", []), "orders")
    )
    charges = [make_charge(str(n), 5000, 100, {"order_id": str(n)}) for n in range(200)]
    deliver("payment_objects", charges, start_query)
    deliver("payment_objects", [make_refund("7", 1000), *charges], start_query)
    assert spark.read.parquet(store.path(live_tables.REVISIONS)).count() == 201
    assert count_last_appended_rows(store, live_tables.ORDER_TOTALS) == 1
    refunded_df = live_tables.read_order_totals(store).filter("refunded > 0")
    assert collect_by_key(refunded_df, "order_key", "transactions") == {"woo-7": 2}


def test_state_stays_bounded_for_charge_with_many_refunds(spark, store, deliver):
    refund_source = {"object": "refund", "charge": "ch_hot"}
    start_query = make_payment_stream_starter(
        store, stage_entity(make_landing_df(spark, "shop_log", []), "orders")
    )
    deliver(
        "payment_objects",
        [
            make_transaction(f"txn_{n}", "refund", -1, 0, refund_source)
            for n in range(2000)
        ],
        start_query,
    )
    deliver(
        "payment_objects",
        [make_charge("hot", 5000, 100, {"order_id": "1"})] * 2000,
        start_query,
    )
    assert collect_by_key(
        live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
    ) == {"woo-1": (1, 20, 0, 2001)}
    checkpoint = store.path(f"{live_tables.ORDER_TOTALS}_checkpoint")
    [state_row] = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(checkpoint)
        .collect()
    )
    assert "ch_hot" in str(state_row) and len(str(state_row)) < 400


def test_state_bucket_count_is_preserved_across_restarts(spark, store, deliver):
    def make_charges(fee: int, fetched_at: str) -> list[dict]:
        return [
            make_charge(f'{n}"é', 5000, fee, {"order_id": str(n)}, fetched=fetched_at)
            for n in range(300)
        ]

    orders_df = stage_entity(make_landing_df(spark, "shop_log", []), "orders")
    initial_charges = make_charges(100, "2026-07-02")
    deliver(
        "payment_objects",
        initial_charges,
        lambda stream_df: live_tables.log_revisions(
            stream_df, orders_df, store, buckets=4
        ),
    )
    deliver(
        "payment_objects",
        initial_charges + make_charges(250, "2026-07-03")[:100],
        make_payment_stream_starter(store, orders_df),
    )
    totals = collect_by_key(
        live_tables.read_order_totals(store), "order_key", "fees transactions"
    )
    assert totals == {f"woo-{n}": (2.5 if n < 100 else 1, 1) for n in range(300)}
    for table, operator_id in (
        (live_tables.REVISIONS, 0),
        (live_tables.ORDER_TOTALS, 1),
    ):
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(store.path(f"{table}_checkpoint"))
        )
        assert state_df.count() == 4


def test_random_out_of_order_updates_converge_to_batch_result(spark, store, deliver):
    rng = random.Random(4)

    def make_random_transaction(index: int) -> dict:
        charge_id = f"ch_{rng.randrange(12)}"
        order_id = rng.choice([None, *"123456"])
        charge_source = {
            "object": "charge",
            "id": charge_id,
            "metadata": {"order_id": order_id},
        }
        refund_source = {"object": "refund", "charge": charge_id}
        txn_type, source = rng.choice(
            [("charge", charge_source), ("refund", refund_source), ("fee", "a bare id")]
        )
        timestamps = {
            "when": f"2026-07-0{rng.randint(1, 3)}",
            "fetched": f"2026-08-01T{index // 60:02}:{index % 60:02}",
        }
        amount_cents = rng.randint(-99, 99)
        fee = rng.choice([None, 7])
        return make_transaction(
            f"txn_{rng.randrange(70)}",
            txn_type,
            amount_cents,
            fee,
            source,
            **timestamps,
        )

    payment_objects = list(map(make_random_transaction, range(300)))
    orders_df = stage_entity(make_landing_df(spark, "shop_log", []), "orders")
    rng.shuffle(payment_objects)
    for offset in (0, 100, 200):
        deliver(
            "payment_objects",
            payment_objects[offset : offset + 120],
            make_payment_stream_starter(store, orders_df),
        )
    matched_df = payments.match_orders(
        stage_transactions(
            clean_objects(make_landing_df(spark, "payment_objects", payment_objects))
        ),
        orders_df,
    )
    expected = collect_by_key(
        payments.order_totals(matched_df), "order_key", TOTALS_COLUMNS
    )
    assert (
        collect_by_key(
            live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
        )
        == expected
        and len(expected) > 3
    )


def test_late_hits_are_merged_into_session_exactly_once(
    store, deliver, stop_after_next_commit
):
    def start_query(stream_df):
        return live_tables.maintain_sessions(stream_df, store)

    deliver(
        "web_hits",
        [make_hit("a", 1, "2026-03-05T10:00", page_location="second", source="bing")]
        * 2,
        start_query,
    )
    stop_after_next_commit()
    with pytest.raises(StreamingQueryException):
        deliver(
            "web_hits",
            [make_hit("a", 1, "2026-01-01T10:00", page_location="first")],
            start_query,
        )
    deliver(
        "web_hits",
        [make_hit("a", 1, "2026-01-01T09:00", shard="intraday_20260101")],
        start_query,
    )
    sessions = collect_by_key(
        live_tables.read_sessions(store), "session_key", "landing_page source hits"
    )
    assert sessions == {"a.1": ("first", "bing", 3)}


def test_order_totals_reflect_transaction_updates(
    spark, store, deliver, stop_after_next_commit
):
    orders_df = stage_entity(
        make_landing_df(
            spark, "shop_log", [make_shop_order("new", 100, orderNumber="N")]
        ),
        "orders",
    )

    def ingest_and_get_totals(*payment_objects: dict) -> dict:
        deliver(
            "payment_objects",
            list(payment_objects),
            make_payment_stream_starter(store, orders_df),
        )
        return collect_by_key(
            live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
        )

    initial_charge = make_charge(
        "a",
        5000,
        None,
        {"order_id": "1"},
        {"receipt_email": "a@mail.example"},
        fetched="2026-07-02",
    )
    assert ingest_and_get_totals(make_refund("a", 1000)) == {}
    assert ingest_and_get_totals(initial_charge) == {"woo-1": (0, 10, 0, 2)}
    # A newer version of the charge references another order, and the query fails before the batch is marked complete.
    stop_after_next_commit()
    with pytest.raises(StreamingQueryException):
        ingest_and_get_totals(
            make_charge("a", 5000, 175, {"OrderNumber": "N"}, fetched="2026-07-03")
        )
    assert ingest_and_get_totals(
        initial_charge, make_refund("a", 1000), make_dispute("a", 4000, fee=1500)
    ) == {"new": (16.75, 10, 40, 3)}
    state_df = spark.read.format("statestore").load(
        store.path(f"{live_tables.REVISIONS}_checkpoint")
    )
    assert "@" not in str(
        state_df.collect()
        + spark.read.parquet(store.path(live_tables.REVISIONS)).collect()
    )


def test_charges_are_rematched_when_orders_arrive_late_or_change(spark, store, deliver):
    shop_records, payment_objects = [], []

    def ingest_and_rematch(
        new_records: list[dict], new_payments: list[dict]
    ) -> tuple[int, dict]:
        shop_records.extend(new_records)
        payment_objects.extend(new_payments)
        orders_df = stage_entity(
            make_landing_df(spark, "shop_log", shop_records), "orders"
        )
        if new_payments:
            deliver(
                "payment_objects",
                new_payments,
                lambda stream_df: live_tables.log_revisions(
                    stream_df, orders_df, store
                ),
            )
        rematched_count = live_tables.rematch_charges(orders_df, store)
        live_tables.maintain_order_totals(store).awaitTermination()
        return rematched_count, collect_by_key(
            live_tables.read_order_totals(store), "order_key", "transactions"
        )

    metadata = {"OrderNumber": "A", "order_id": "1"}
    early_payments = [
        make_charge("a", 900, 30, metadata),
        make_refund("a", 100),
        make_charge("b", 500, 20, {"OrderNumber": "B"}),
    ]
    assert ingest_and_rematch(
        [], [*early_payments, make_charge("c", 100, 5, {"order_id": "2"})]
    ) == (0, {"woo-1": 2, "woo-2": 1})
    late_orders = [
        make_shop_order("a", 900, orderNumber="A"),
        make_shop_order("b", 500, orderNumber="B"),
    ]
    assert ingest_and_rematch(late_orders, []) == (2, {"a": 2, "b": 1, "woo-2": 1})
    assert count_last_appended_rows(store, live_tables.ORDER_TOTALS) == 3
    # Order b gets a new order number, and the charge rematched to order a is refetched with a different fee.
    renumbered_order = make_shop_order("b", 500, orderNumber="Z", updated="2026-07-05")
    refetched_charge = make_charge("a", 900, 45, metadata, fetched="2026-07-06")
    assert ingest_and_rematch([renumbered_order], [refetched_charge]) == (
        1,
        {"a": 2, "woo-2": 1},
    )

    transactions_df = stage_transactions(
        clean_objects(make_landing_df(spark, "payment_objects", payment_objects))
    )
    matched_df = payments.match_orders(
        transactions_df,
        stage_entity(make_landing_df(spark, "shop_log", shop_records), "orders"),
    )
    expected = collect_by_key(
        payments.order_totals(matched_df), "order_key", TOTALS_COLUMNS
    )
    assert (
        collect_by_key(
            live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
        )
        == expected
    )


def test_running_job_matches_charge_to_late_arriving_order(
    spark, store, tmp_path, monkeypatch
):
    def append_landing_rows(table: str, *rows: dict) -> None:
        make_landing_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def rematch_and_stop_on_change(orders_df, store) -> None:
        rematched_count = original_rematch(orders_df, store)
        for query in spark.streams.active:
            query.processAllAvailable()
        if rematched_count:
            raise InterruptedError
        assert orders_df.isEmpty()
        append_landing_rows("shop_log", make_shop_order("o", 100, orderNumber="N"))

    original_rematch = live_tables.rematch_charges
    monkeypatch.setattr(live_tables, "rematch_charges", rematch_and_stop_on_change)
    append_landing_rows("shop_log")
    append_landing_rows(
        "payment_objects", make_charge("a", 100, 33, {"OrderNumber": "N"})
    )
    with pytest.raises(InterruptedError):
        streams.follow(
            store,
            str(tmp_path),
            "payment_objects",
            every="0.2 seconds",
            rematch_seconds=0,
        )
    assert collect_by_key(
        live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
    ) == {"o": (0.33, 0, 0, 1)}
    assert not spark.streams.active


def test_cli_processes_new_files_in_initially_empty_directory(spark, store, tmp_path):
    data_dir = tmp_path / "data"
    (data_dir / "payment_objects.parquet").mkdir(parents=True)
    make_landing_df(
        spark, "shop_log", [make_shop_order("o", 100, orderNumber="N")]
    ).write.parquet(f"{data_dir}/shop_log.parquet")

    def run_cli_and_get_totals() -> dict:
        assert (
            main(
                [
                    "stream",
                    "payment_objects",
                    "--data",
                    str(data_dir),
                    "--store",
                    store.folder.root,
                ]
            )
            == 0
        )
        return collect_by_key(
            live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
        )

    assert run_cli_and_get_totals() == {}
    payments_df = make_landing_df(
        spark, "payment_objects", [make_charge("a", 100, 33, {"OrderNumber": "N"})]
    )
    payments_df.write.mode("append").parquet(f"{data_dir}/payment_objects.parquet")
    assert run_cli_and_get_totals() == {"o": (0.33, 0, 0, 1)}


def test_payment_queries_run_concurrently(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    orders_df = stage_entity(make_landing_df(spark, "shop_log", []), "orders")
    input_dir.mkdir()
    revisions_query = live_tables.log_revisions(
        stream_landed(spark, str(input_dir), "payment_objects"),
        orders_df,
        store,
        "0.2 seconds",
    )
    totals_query = live_tables.maintain_order_totals(store, "0.2 seconds")
    try:
        payments_df = make_landing_df(
            spark,
            "payment_objects",
            [make_refund("a", 40), make_charge("a", 100, 3, {"order_id": "1"})],
        )
        payments_df.coalesce(1).write.mode("append").parquet(str(input_dir))
        revisions_query.processAllAvailable()
        totals_query.processAllAvailable()
    finally:
        revisions_query.stop()
        totals_query.stop()
    assert collect_by_key(
        live_tables.read_order_totals(store), "order_key", TOTALS_COLUMNS
    ) == {"woo-1": (0.03, 0.4, 0, 2)}
