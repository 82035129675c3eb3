"""Copy a data directory, injecting hot keys and edge-case rows. The corrupted text and numbers are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.retail.model import EXPORT
from starloom.retail.tables import STORED_NAMES

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "N/A",
    "NA",
    "nan",
    "05408",
    "5408",
    "000",
    "a\r\nb",
    "a\rb",
    "b\n",
    '"',
    '""x',
    "\\",
    '\\"',
    ",",
    "#1",
    "JosÃ©",
    "Ã",
    " É\ta",
    "é\xa0a",
    "\U0001f600",
    "～",
    "x" * 5000,
)
EDGE_CASE_AMOUNTS = (None, 0.0, -0.0, 1.005, -2.675, 0.004, 1e9)


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables to ``output_dir`` with edge cases injected and return its path."""
    mutators = {
        "order_lines": _inject_line_edge_cases,
        "order_feed": _inject_feed_edge_cases,
        "export_records": _shuffle_records,
        "stored_facts": _inject_fact_edge_cases,
        "stored_products": _inject_member_edge_cases,
        "stored_customers": _inject_member_edge_cases,
        "orders": _inject_order_edge_cases,
    }
    for name in {*mutators, *STORED_NAMES.values()}:
        original = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = original.to_pylist()
        if name in mutators:
            mutators[name](rows, random.Random(name))
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _inject_line_edge_cases(rows: list[dict], draw: random.Random) -> None:
    template_row = dict(next(row for row in rows if None not in row.values()))
    for i, row in enumerate(rows):
        row_id = (row["row_id"] - 100) ** 5
        if i % 3 == 0:
            row.update(template_row)
        elif i % 4 == 0:
            row.update(
                {
                    name: template_row[name]
                    for name in draw.sample(
                        ["order_id", "customer_id", "product_id"], 2
                    )
                }
            )
        elif i % 4 == 1:
            row[draw.choice(EXPORT.names_of("string"))] = draw.choice(EDGE_CASE_TEXTS)
            row[draw.choice(EXPORT.names_of("double"))] = draw.choice(EDGE_CASE_AMOUNTS)
        row["row_id"] = row_id


def _inject_feed_edge_cases(rows: list[dict], draw: random.Random) -> None:
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    events_by_id = {row["event_id"]: row for row in rows}
    for i, event in enumerate(events_by_id.values()):
        if i % 3 == 0:
            event.update(
                row_id=1,
                changed_at=dst_gap_time + timedelta(hours=84 * draw.randrange(-40, 40)),
            )
        elif i % 7 == 0:
            event.update(op=draw.choice(["INSERT", "upsert", ""]))
        elif i % 5 == 0:
            event.update(
                order_date=draw.choice(["2-30-2024", "1-2-2024 ", "1-2-24", ""]),
                customer_id=None,
            )
            event.update(
                sent_at=event["changed_at"]
                + timedelta(seconds=3600, microseconds=i % 2)
            )
        elif i % 4 == 0:
            event.update(
                row_id=draw.randrange(20) ** 5,
                customer_id=f"NEW-{i % 5}",
                sales=draw.choice(EDGE_CASE_AMOUNTS),
            )
    hot_event = next(
        event for event in events_by_id.values() if event["op"] == "insert"
    )
    rows[:] = [events_by_id[row["event_id"]] for row in rows] + [hot_event] * (
        len(rows) // 2
    )


def _inject_fact_edge_cases(rows: list[dict], draw: random.Random) -> None:
    for i, row in enumerate(rows):
        if i % 3 == 0:
            row.update(orden_id="HOT", id_cliente=1, id_producto=draw.randrange(150))
        elif i % 5 == 0:
            row[draw.choice([name for name in row if name.startswith("id_")])] = (
                draw.choice([None, -1, 0, 10**12])
            )
            row[draw.choice(["monto_ventas", "ganancia", "desceunto"])] = draw.choice(
                EDGE_CASE_AMOUNTS
            )


def _inject_member_edge_cases(rows: list[dict], draw: random.Random) -> None:
    surrogate_key, business_key, *_ = rows[0]
    for i, value in enumerate([None, None, "", rows[3][business_key]]):
        rows.append(
            {**draw.choice(rows), surrogate_key: 10_000 + i, business_key: value}
        )


def _inject_order_edge_cases(rows: list[dict], draw: random.Random) -> None:
    for row in rows[::3]:
        row["o_orderdate"] += timedelta(minutes=draw.randrange(24 * 60))
        row[
            draw.choice(
                ["o_custkey", "o_orderstatus", "o_orderpriority", "o_orderdate"]
            )
        ] = None


def _shuffle_records(rows: list[dict], draw: random.Random) -> None:
    header = ",".join(EXPORT.headers)

    def make_record(**fields: str) -> str:
        return ",".join(
            {"order_date": "3-4-2024", "sales": "1.5", **fields}.get(name, "")
            for name in EXPORT.names
        )

    numbers = [
        "+7",
        "007",
        "1.",
        ".5",
        "1e3",
        "1E-2",
        "9" * 19,
        " 1",
        "1d",
        "0x1",
        "inf",
        "-",
        ".",
        '"2"',
        '"NA"',
    ]
    dates = [
        "2024-3-4 23:59:59",
        "2024-3-4 24:00:00",
        "2024-2-30",
        "3-4-2024",
        "2024-3-4 1:02:03",
    ]
    files = [
        [""],
        ["", ""],
        ["", header],
        [header],
        [
            header + ",Sales,",
            make_record() + ",x,NA",
            make_record() + ",",
            make_record() + ",,,",
        ],
        [
            header,
            *(make_record(quantity=text) for text in numbers),
            *(make_record(sales=text) for text in numbers),
        ],
        [
            header,
            make_record(order_date="NA"),
            *(make_record(order_date=text, ship_date="soon") for text in dates),
        ],
        [
            header,
            make_record(order_date="31/7/2024"),
            make_record(order_date="3/4/2024"),
            ",",
            " ",
            '""',
        ],
        [
            header,
            make_record(product_name='"a ""b"",\r\nc\\"', city='""""'),
            make_record(product_name='"' + 'é"",' * 5000 + '"'),
        ],
        [header, make_record(), make_record(), make_record(sales="2")],
        [header, make_record(), make_record(sales="2"), make_record()],
        [header, make_record(), "", make_record(sales="2"), make_record()],
        [
            header,
            *(
                make_record(order_id=f"BIG-{i}", product_id=f"P-{i % 7}")
                for i in range(150)
            ),
        ],
    ]
    for file_id, records in enumerate(files, start=-3):
        record_no = -70_000
        for text in records:
            record_no += draw.randrange(1, 20_000)
            metadata = {
                "record_id": -len(rows),
                "file_id": 1000 * file_id - 1,
                "record_no": record_no,
            }
            rows.append({**metadata, "raw": text.encode("latin-1")})
    draw.shuffle(rows)
