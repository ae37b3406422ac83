"""Generate a small sales dataset covering the edge cases that the table specifications allow.

All rows are synthetic test data, including the deliberately corrupted records.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from rowferry.layouts import Field, Layout, stacked_fields
from rowferry.operators.records import change_export_fields
from rowferry.sales import ORDERS, SALES
from rowferry.sources.readers import log_schema

KEYS = [
    -(2**63),
    -101,
    -100,
    -1,
    0,
    *range(1, 12),
    99,
    100,
    2**40,
    2**62,
    2**62 + 1,
    2**63 - 1,
]
TEXTS = [
    "",
    " ",
    "Paid",
    "paid",
    " Paid ",
    "Cancelled",
    "Returned",
    "é",
    "é",
    "É",
    "～",
]
TEXTS += ["😀" * 15, "😀" * 16, "x" * 151, 'a,"b"\r\nc\\', "a@lapsed.example", "NULL"]
MONEY = ["0.00", "0.50", "-0.01", "19.99", "9999999999.99"]
RAW_VALUES_BY_TYPE = {
    LongType: [
        "1",
        "2",
        "007",
        "7",
        "-3",
        "9223372036854775807",
        "9223372036854775808",
        "+4",
        "５",
    ],
    IntegerType: ["1", "2", "3", "4", "0", "-1", "2147483648", "1.0", " 1", '"1\n"'],
    DecimalType: [
        "1",
        "1.5",
        "1.50",
        "-0.25",
        "00.10",
        "9999999999999.99",
        "1.",
        ".5",
        "1.005",
        "1e2",
    ],
    StringType: [
        "a",
        " a ",
        "NULL",
        "a\\",
        '"a,b"',
        '"say ""hi"""',
        '"a\r\nb"',
        "😀" * 16,
        "x" * 151,
    ],
}
TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00",
    "2024-02-29 23:59:59.999",
    "1500-01-01 00:00:00.010",
]
TIMESTAMP_STRINGS += [
    "2025-02-29 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 00:00:00.5",
    "2025-01-01",
]
LSN_STRINGS = ["0x1f", "0X1F", " 1F ", "0", "f" * 20, "0x", "0x0x1", "1" * 21, "0xg"]


def write_edge_case_tables(output_dir: Path, seed: int, *, empty: bool = False) -> None:
    """Write all tables. With ``empty``, only the control and minimum LSN tables have rows."""
    generator = _DataGenerator(seed)
    log_rows = generator.log()
    tables = {
        "change_log": (log_rows, to_arrow_schema(log_schema(SALES))),
        "stg_orders": (
            generator.staged(),
            to_arrow_schema(ORDERS.schema.add("cdc_operation", "string")),
        ),
        "csv_records": (generator.records(), None),
        "orders": (generator.outside_orders(), None),
        "etl_control": (generator.control(log_rows), None),
    }
    for layout in SALES:
        for prefix, rows in zip(("src", "tgt"), generator.sides(layout)):
            tables[f"{prefix}_{layout.folder}"] = (rows, to_arrow_schema(layout.schema))
    tables["log_floor"] = (_make_min_lsn_rows(tables["etl_control"][0]), None)
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(rows, schema)
        schema_only = empty and name not in ("etl_control", "log_floor")
        pq.write_table(
            table[:0] if schema_only else table, output_dir / f"{name}.parquet"
        )


def _make_min_lsn_rows(control_rows: list[dict]) -> list[dict]:
    """Build minimum LSN rows that alternate between checkpoint + 1 and checkpoint + 2."""
    return [
        {
            "table_name": row["table_name"],
            "min_lsn": (int(row["last_processed_lsn"] or "0", 16) + 1 + i % 2).to_bytes(
                10
            ),
        }
        for i, row in enumerate(control_rows)
    ]


class _DataGenerator(Random):
    def time(self) -> datetime:
        """Return a timestamp from a few hours in March 2025, one of which is in the DST gap."""
        day = datetime(2025, 3, self.choice([1, 9, 14, 15, 21, 22, 25, 26, 28]))
        return day + timedelta(
            hours=self.choice([0, 1, 2, 3]), milliseconds=self.choice([0, 0, 1, 500])
        )

    def value(self, field: Field, nulls: float):
        if (
            self.random() < (nulls if field.required else 0.2)
            and field.name != "modified_date"
        ):
            return None
        match field.type:
            case LongType():
                return self.choice(KEYS)
            case IntegerType():
                return self.choice([-1, 0, 1, 2, 3, 2**31 - 1])
            case DecimalType():
                return Decimal(self.choice(MONEY))
            case StringType():
                return self.choice(TEXTS)
        return self.time() - timedelta(
            days=self.randrange(400) if field.name == "order_date" else 0
        )

    def row(self, fields, nulls: float = 0.0) -> dict:
        return {field.name: self.value(field, nulls) for field in fields}

    def altered(self, row: dict, layout: Layout) -> dict:
        return {
            **row,
            **self.row(self.sample(layout.fields[1:], self.choice([0, 0, 1, 2]))),
        }

    def sides(self, layout: Layout) -> tuple[list[dict], list[dict]]:
        rows = [{**self.row(layout.fields), layout.key: key} for key in KEYS]
        return self.sample(rows, 17), [
            self.altered(row, layout) for row in self.sample(rows, 17)
        ]

    def log(self) -> list[dict]:
        """Generate a shuffled log of random changes whose commit times do not follow LSN order."""
        rows, latest_images = [], {}
        for _ in range(120):
            lsn, commit_time = self.randbytes(10), self.time()
            for seqval in range(self.choice([1, 1, 2, 12])):
                layout = self.choice(SALES)
                key = self.choice([*KEYS[::2], 1, 1, 1, None])
                table = self.choice([layout.name] * 30 + [layout.name.lower()])
                for op_code in self.choice(
                    [[1], [2], [2], [3, 4], [3, 4], [1, 2], [3], [4], [5], [0]]
                ):
                    image = latest_images.get((table, key)) or self.row(
                        layout.fields, nulls=0.05
                    )
                    if op_code == 2 and self.random() < 0.5:
                        key = self.choice(KEYS[::2])
                    if op_code in (2, 4):
                        image = latest_images[table, key] = self.altered(image, layout)
                    noise = self.row(self.sample(stacked_fields(SALES), 2))
                    lag = timedelta(
                        microseconds=self.choice(
                            [-1500, 0, 3_600_000_000, 3_600_001_000]
                        )
                    )
                    metadata = {
                        "start_lsn": lsn,
                        "seqval": seqval,
                        "op_code": op_code,
                        "table_name": table,
                    }
                    timestamps = {
                        "commit_time": commit_time,
                        "captured_at": self.choice([commit_time + lag, self.time()]),
                    }
                    rows.append(
                        {**noise, **image, layout.key: key, **metadata, **timestamps}
                    )
        rows += self.sample(rows, 60)
        return self.sample(rows, len(rows))

    def control(self, log_rows: list[dict]) -> list[dict]:
        lsns = sorted("0x" + row["start_lsn"].hex().upper() for row in log_rows)
        rows = [
            {
                "table_name": layout.name,
                "last_watermark": self.time(),
                "last_processed_lsn": self.choice(lsns[: len(lsns) // 2]),
                "last_run_status": self.choice(["SUCCESS", "CDC_BASELINE"]),
                "last_run_time": self.time(),
                "column_list": ", ".join(layout.columns),
            }
            for layout in self.sample(SALES, len(SALES))
        ]
        for column in (
            "last_watermark",
            "last_processed_lsn",
            "last_run_status",
            "last_run_time",
        ):
            self.choice(rows)[column] = None
        return rows

    def staged(self) -> list[dict]:
        flags = ["I", "U", "D", "I", "U", "D", None, "u", " "]
        rows = [
            {**self.row(ORDERS.fields), "cdc_operation": self.choice(flags)}
            for _ in range(30)
        ]
        variants = [
            {**self.altered(row, ORDERS), "cdc_operation": self.choice(flags)}
            for row in rows[:8]
        ]
        return rows + variants + rows[5:15]

    def spelled(self, field: Field) -> str:
        raw_values = (
            LSN_STRINGS
            if field.name == "start_lsn"
            else RAW_VALUES_BY_TYPE.get(type(field.type), TIMESTAMP_STRINGS)
        )
        return self.choice(
            [*raw_values, "", '""'] if self.random() < 0.3 else raw_values[:3]
        )

    def records(self) -> list[dict]:
        feeds = {layout.name: layout.fields for layout in SALES}
        feeds["OrderChanges"] = change_export_fields(ORDERS)
        rows = []
        for feed, fields in feeds.items():
            texts = [None, "", " ", ","]
            for i in range(80):
                values = [self.spelled(field) for field in fields]
                if i > 20 and feed != "OrderChanges":
                    values[0] = str(i)
                texts.append(
                    ",".join(self.choice([values] * 20 + [values[:-1], [*values, ""]]))
                )
            header = ",".join(field.name for field in fields)
            for file_name, chunk in (
                (f"{feed}_1.csv", texts[:60]),
                (f"{feed}_2.csv", texts[50:]),
            ):
                rows += [
                    {
                        "file_name": file_name,
                        "record_no": i,
                        "feed": feed,
                        "record_text": text,
                    }
                    for i, text in enumerate([header, *chunk], start=1)
                ]
        return rows

    def outside_orders(self) -> list[dict]:
        amounts = [
            1.005,
            -1.005,
            2.675,
            1e-7,
            999999999999.995,
            1e300,
            float("nan"),
            float("-inf"),
            None,
        ]
        timestamps = [
            datetime(1969, 12, 31, 23, 59, 59, 999500),
            datetime(2025, 3, 9, 2, 30, 0, 499),
            None,
        ]
        return [
            {
                "o_orderkey": key,
                "o_custkey": self.choice([1, 2, 3, None]),
                "o_orderstatus": self.choice([*TEXTS, None]),
                "o_totalprice": self.choice(amounts),
                "o_orderdate": self.choice([*timestamps, self.time()]),
            }
            for key in range(80)
        ]
