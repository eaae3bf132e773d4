"""Test data builders for small landing tables. All IDs, names and payments are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans import gold, silver
from tallyhouse.schemas import LANDED_TABLES, MERCHANT_FEED, TRANSACTION_FEED

START_TIME = datetime(2024, 5, 6, 10, 0)


def at(**offset: float) -> datetime:
    """Return a naive UTC datetime offset from ``START_TIME``, a Monday morning."""
    return START_TIME + timedelta(**offset)


def payment(
    transaction_id: str | None, time: datetime | str | None = START_TIME, **fields
) -> dict:
    """Build a raw payment record that is valid and on time unless overridden by ``fields``."""
    is_datetime = isinstance(time, datetime)
    return {
        "transaction_id": transaction_id,
        "customer_id": "c1",
        "merchant_id": "m1",
        "amount": 100.0,
        "currency": "INR",
        "transaction_timestamp": str(time) if is_datetime else time,
        "payment_method": "UPI",
        "transaction_status": fields.pop("status", "Success"),
        "city": "Pune",
        "device_type": "Android",
        "data_source": "gateway",
        "layer": "bronze",
        "ingested_at": time if is_datetime else START_TIME,
    } | fields


def make_merchant(
    merchant_id: str | None, name: str | None = "Alpha Mart", **fields
) -> dict:
    """Build a raw merchant record. Pass ``update_id`` and ``changed_at`` to build an update."""
    return {
        "merchant_id": merchant_id,
        "merchant_name": name,
        "merchant_category": "Grocery",
        "city": "Pune",
        "merchant_tier": "Gold",
        "data_source": "master",
        "layer": "bronze",
        "ingested_at": START_TIME,
        "is_deleted": False,
    } | fields


def make_feed_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build archived feed line records from a mapping of file names to lines."""
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        {"line_id": 10 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(file_lines)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the landing schema of ``table_name``."""
    utc_rows = [
        {
            k: v.replace(tzinfo=UTC) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(utc_rows, to_arrow_schema(LANDED_TABLES[table_name]))


def make_landing_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the landing schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), LANDED_TABLES[table_name]
    )


def make_gold_df(
    spark: SparkSession, payments: Iterable[dict], merchants=()
) -> DataFrame:
    """Build the gold transactions DataFrame from raw payments and merchants."""
    return gold.enrich_transactions(
        silver.clean_transactions(make_landing_df(spark, "raw_transactions", payments)),
        silver.clean_merchants(make_landing_df(spark, "raw_merchants", merchants)),
    )


def write_landing(landing_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the landing tables as Parquet and return the directory. Omitted tables are empty."""
    landing_dir.mkdir(exist_ok=True)
    for name in LANDED_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


def write_edge_case_landing(landing_dir: Path, seed: int = 0) -> str:
    """Write tables sampled from a few edge-case values to force ties, nulls, gaps and key skew."""
    rng = random.Random(seed)
    choice = rng.choice
    merchant_ids = (
        ["m1"] * 8 + [f"m{n}" for n in range(2, 14)] + [None, "", " M2", "é", "𝔪"]
    )
    days = [0, 0, 0, 0, 1, 1, 2, 7, 8, 30, 31, 95, 238, 239, 300]
    seconds = [0, 0, 1, 120, 121, 599, 600, 1800, 1801, 3600, 7200, 43200, 50400, 86399]
    delays = [0, 0, 0.5, 3600, 3600.5, 86400, 86400.5, 604800, 5_000_000, -1]
    time_formats = ["%Y-%m-%d %H:%M:%S"] * 8 + [
        "%d-%m-%Y %H:%M:%S",
        "%d-%m-%Y %H:%M",
        "%Y-%m-%d",
    ]
    amounts = [100.0] * 9 + [0.01, 0.125, 500.0, 500.01, 50_000.0, 100_000.0]

    def generate_payment() -> dict:
        event_time = at(days=choice(days), seconds=choice(seconds))
        return payment(
            choice([f"t{rng.randrange(900)}"] * 10 + ["hot"] * 5 + [None, ""]),
            choice([event_time.strftime(choice(time_formats))] * 30 + [None]),
            customer_id=choice(
                ["c1"] * 8 + [f"c{n}" for n in range(2, 16)] + [None, "", "C1"]
            ),
            merchant_id=choice([*merchant_ids, "unlisted", "M3", "Unknown Merchant"]),
            amount=choice(
                amounts * 4 + [None, float("nan"), 0.0, -0.0, -5.0, 100_000.01]
            ),
            currency=choice(
                ["INR", "inr", " ₹ ", "₹ INR", "INR", "jpy", "chf", "", None]
            ),
            payment_method=choice(
                ["UPI", "upi-payment", "upi", "CC", "e_wallet", "cash", None]
            ),
            status=choice(
                ["Success", " success", "FAILED"] * 3
                + ["Refunded", "pending", "", None]
            ),
            city=choice(["Pune", " pune ", "navi-MUMBAI", "são  belira", " ", None]),
            device_type=choice(["Android", "I Phone", "browser", "ussd\t", None]),
            data_source=choice(["gateway", "Gateway", "batch"]),
            ingested_at=event_time + timedelta(seconds=choice(delays)),
        )

    def generate_merchant() -> dict:
        return make_merchant(
            choice([*merchant_ids, "idle"]),
            choice(["Alpha", " Alpha ", "alpha", 'A "b", \\c\r\nd', "", None]),
            merchant_category=choice(
                ["grocery", "GROCERY ", "fuel", "food & dining", "", None]
            ),
            city=choice(["Pune", "pune", "Delhi", None]),
            merchant_tier=choice(["gold", "Gold", None]),
            data_source=choice(["master", " Master "]),
        )

    def generate_rate(rate_id: int) -> dict:
        return {
            "rate_id": rate_id,
            "rate_date": choice(
                [at(days=choice(days[4:]) + choice([0, 0, 1])).date()] * 9 + [None]
            ),
            "currency": choice(["JPY", " ¥", "chf", "INR", "usd", "", None]),
            "inr_per_unit": choice(
                [rate_id / 8] * 9 + [None, float("nan"), float("inf"), 0.0, -1.0]
            ),
        }

    def generate_dispute(dispute_id: int) -> dict:
        return {
            "dispute_id": dispute_id,
            "transaction_id": choice(
                [f"t{rng.randrange(500)}"] * 9 + ["hot", None, ""]
            ),
            "reason": choice(["Fraud", " FRAUD ", "fraud\t", "Not Received", "", None]),
            "opened_at": START_TIME,
            "is_upheld": choice([True, True, False, None]),
            "decided_at": choice(
                [at(days=choice(days), seconds=choice(seconds))] * 9 + [None]
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def generate_feed(
        make_row, field_names: list[str], lines_per_file: int
    ) -> list[dict]:
        def generate_line() -> str:
            fields = {
                k: v for k, v in make_row().items() if k in field_names and v == v
            }
            return json.dumps(
                fields | choice([{}, {}, {"fee": 1}, {"fee": "1"}, {"tags": [{}]}])
            )

        files = {
            name: [generate_line() for _ in range(lines_per_file)]
            for name in ("a.jsonl", "b c+%.jsonl", "007")
        }
        files["a.jsonl"] += ["", " \t", "{}"]
        files["007"] += ["", "[1]", generate_line()[:20], generate_line(), "plain text"]
        return make_feed_lines(files)

    merchant_changes = [
        generate_merchant()
        | {
            "update_id": update_id,
            "changed_at": at(days=choice(days), seconds=choice(seconds[:4])),
            "is_deleted": choice([False, False, False, True]),
        }
        for update_id in range(150)
    ]
    return write_landing(
        landing_dir,
        raw_transactions=add_duplicates([generate_payment() for _ in range(1500)]),
        raw_merchants=add_duplicates([generate_merchant() for _ in range(50)]),
        transaction_updates=add_duplicates(
            [generate_payment() | {"update_id": n} for n in range(600)]
        ),
        merchant_updates=add_duplicates(merchant_changes),
        transaction_feed_lines=generate_feed(
            generate_payment, TRANSACTION_FEED.names, 80
        ),
        merchant_feed_lines=generate_feed(generate_merchant, MERCHANT_FEED.names, 15),
        exchange_rates=add_duplicates(
            [generate_rate(rate_id) for rate_id in range(80)]
        ),
        payment_disputes=add_duplicates(
            [generate_dispute(dispute_id) for dispute_id in range(400)]
        ),
    )
