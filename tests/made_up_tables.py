"""Synthetic source tables for tests. All names, phone numbers, addresses and malformed records are fake."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.sources.catalog import DEFAULT_TABLE_NAMES

TABLES = [
    *DEFAULT_TABLE_NAMES.values(),
    "customer",
    "nation",
    "region",
    "orders",
    "lineitem",
]

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "plain",
        "Plain",
        "NULL",
        "\\N",
        "#hash",
        "a,b",
        "a|b",
        "tab\there",
    ),
    *(
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "end\n",
    ),
    *("é", "e\u0301", "整備", "\U0001f697", "\uffee", "\ufeffmark", "long " * 1000),
]
PHONES = [None, "", "none", "000-000", "555-0101", "(555) 0101", "555-0102", "５５５"]
PHONES += [f"555-02{n:02}" for n in range(60)]
ADDRESSES = [
    " 1 Elm Row ",
    "1 elm row",
    "\t1 elm row",
    "É Lane",
    "é lane",
    *(f"{n} Oak Way" for n in range(60)),
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        (
            "0.00",
            "0.10",
            "0.10",
            "-0.50",
            "-120.25",
            "19.99",
            "100.00",
            "2500.75",
            "9999999999999.99",
        ),
    ),
]
FRACTIONS = [None, *map(Decimal, ("0.00", "0.05", "0.10", "1.00", "-0.25"))]
FLOAT_PRICES = [
    None,
    0.1,
    2.675,
    1.005,
    -0.125,
    -0.0,
    150.0,
    1e13,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_DATES = [
    None,
    date(1969, 12, 31),
    date(2017, 12, 31),
    date(2023, 12, 31),
    date(2024, 6, 30),
    date(2024, 7, 1),
]

RUN_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "7",
        "[]",
        "{}",
        '{"rows": 3}',
        '{"sum_avg_order_value": 10',
        '{"rows": 1} extra',
    ),
    '[{"sum_avg_num_items_per_order": 100, "sum_avg_order_value": 1000}]',
    '{"sum_avg_num_items_per_order": 0, "sum_avg_order_value": 0.9}',
    '{"sum_avg_num_items_per_order": -100, "sum_avg_order_value": -1000.5}',
    '{"sum_avg_num_items_per_order": "1e2", "sum_avg_order_value": "1000.99"}',
    '{"sum_avg_num_items_per_order": 100, "sum_avg_order_value": " 1000"}',
    '{"sum_avg_num_items_per_order": true, "SUM_AVG_ORDER_VALUE": 1000, "nested": {"rows": 1}, "huge": 1e30}',
    '{"sum_avg_order_value": 5, "sum_avg_num_items_per_order": 100, "sum_avg_order_value": 1001}',
    '{"sum_avg_order_value": 1000, "sum_avg_order_value": null}',
]
EDGE_CASE_RUN_IDS = [
    "",
    "1999",
    "2019-02-30-00-00",
    "2019-1-05-00-00",
    "2019-03-01-24-00",
    "2019-03-02-10-00 ",
    "2019-é",
]

VALID_FIELDS = (
    "7|8|9|1|2.00|10.5|0|0.08|A|F|2024-02-29|2024-03-01|2024-03-02|RING|VAN|fine".split(
        "|"
    )
)
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "N/A",
        "007",
        "-0",
        "+1",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1.234",
        "1,5",
        "1e3",
        "２",
        "a|b",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9999999999999.99",
        "10000000000000",
    ),
    *(
        "2023-02-29",
        "2024-1-5",
        "05-01-2024",
        "2024-01-05 10:00",
        "0000-01-01",
        "1500-03-01",
    ),
]


def write_tables(
    output_dir: Path, template_dir: str, rows_by_table: Mapping[str, list[tuple]]
) -> str:
    """Write each source table as Parquet using its schema from `template_dir`. Missing trailing columns are null."""
    for table in TABLES:
        schema = pq.read_schema(f"{template_dir}/{table}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with nulls, orphan keys, duplicates, ties, extreme values and a hot key in a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_keys = [0, -5, 2**62 + 1, *range(1, 60)]
    order_keys = [0, -1, 2**62 + 1, 2**62 + 2, *range(100, 400)]
    part_keys = list(range(80))
    supplier_keys = list(range(6))
    nation_keys = list(range(4))

    def sample_foreign_key(
        keys: list[int], orphan_keys: tuple = (None, 9001, 9002)
    ) -> int | None:
        draw = rng.random()
        return (
            keys[0]
            if draw < 1 / 3
            else choice(orphan_keys) if draw > 0.92 else choice(keys)
        )

    def sample_texts(count: int) -> list:
        return [choice(TEXTS) for _ in range(count)]

    def sample_date() -> date | None:
        if rng.random() < 0.15:
            return choice(EDGE_CASE_DATES)
        return date(2024, 6, 30) - timedelta(int(rng.expovariate(1 / 200)))

    def make_customer(key: int) -> tuple:
        address = choice(ADDRESSES + TEXTS)
        segment = choice([None, "FLEET", "fleet", "FLEET "])
        return (
            key,
            choice(TEXTS),
            address,
            sample_foreign_key(nation_keys),
            choice(PHONES),
            choice(AMOUNTS),
            segment,
            choice(TEXTS),
        )

    def make_slowly_changing_customer(key: int) -> tuple:
        return (
            (key, choice([None, "Ada"]), None, 1)
            if rng.random() < 0.6
            else make_customer(key)
        )

    def make_order(key: int) -> tuple:
        return (
            key,
            sample_foreign_key(customer_keys),
            choice("OPF"),
            choice(AMOUNTS),
            sample_date(),
            *sample_texts(2),
            choice([None, 0, 1]),
            choice(TEXTS),
        )

    def make_line_item() -> tuple:
        keys = (
            sample_foreign_key(order_keys, (9001,)),
            sample_foreign_key(part_keys),
            sample_foreign_key(supplier_keys),
            choice([None, 0, 1, 2, 3]),
        )
        amounts = choice(AMOUNTS), choice(AMOUNTS), choice(FRACTIONS), choice(FRACTIONS)
        return (
            *keys,
            *amounts,
            choice([None, "R", "r", "R ", "A"]),
            "F",
            sample_date(),
            sample_date(),
            sample_date(),
            *sample_texts(3),
        )

    def make_change_feed(keys: list[int], make_row) -> list[tuple]:
        changes = []
        for feed_id in rng.sample(range(1000), 250):
            # These timestamps span the spring-forward DST transition in New York.
            changed_at = datetime(2024, 3, 10, 2, 30) + timedelta(
                minutes=30 * rng.randint(-30, 30), microseconds=choice([0, 0, 1])
            )
            delay = timedelta(
                hours=choice([0, 0, 12, 12, 100]), microseconds=choice([0, 1, -1])
            )
            change_type = choice(["I", "U", "U", "D", "d", "I "])
            key = sample_foreign_key(keys, (9001, 9003))
            changed_row = (
                (key,) if change_type == "D" and feed_id % 2 else make_row(key)
            )
            changes.append(
                (feed_id, change_type, changed_at, changed_at + delay, *changed_row)
            )
        return changes + rng.choices(changes, k=40)

    def make_export_record(record_id: int) -> tuple:
        fields = list(VALID_FIELDS)
        fields[rng.randrange(len(fields))] = choice(EDGE_CASE_FIELDS)
        text = choice([None, "", "|" * 15]) if record_id % 25 == 0 else "|".join(fields)
        return record_id, "lines.txt", datetime(2024, 9, 30, 18, 0, 0, 999999), text

    def make_run_payload() -> str | None:
        item_count = rng.randint(96, 104)
        order_value = rng.uniform(960, 1040)
        valid_payload = f'{{"sum_avg_num_items_per_order": {item_count}, "sum_avg_order_value": {order_value}}}'
        return choice(RUN_PAYLOADS) if rng.random() < 0.4 else valid_payload

    line_items = [make_line_item() for _ in range(1000)]
    line_items += rng.choices(line_items, k=100)
    run_times = {
        datetime(2024, 3, 10, 2, 30) - timedelta(hours=6 * rng.randint(-40, 300))
        for _ in range(200)
    }
    run_ids = [
        "2018-01-01-00-00",
        *EDGE_CASE_RUN_IDS,
        *(f"{run_time:%Y-%m-%d-%H-%M}" for run_time in sorted(run_times)),
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2020, 1, 1, 23, 59, 59),
        datetime(1969, 12, 31, 0, 0, 1),
    ]
    return {
        "src_region": [
            (0, "NORTH", None),
            (1, "NORTH", "same name"),
            (2, "", "no name"),
        ],
        "src_nation": [
            (key, f"Nation {key % 3}", region_key, choice(TEXTS))
            for key, region_key in zip(nation_keys, [0, 2, None, 77])
        ],
        "src_customer": [make_customer(key) for key in customer_keys],
        "src_orders": [make_order(key) for key in order_keys],
        "src_lineitem": line_items,
        "src_part": [
            (
                key,
                *sample_texts(2),
                choice([None, "A", "a"]),
                "T",
                1,
                "BOX",
                choice(AMOUNTS),
                choice(TEXTS),
            )
            for key in part_keys
        ],
        "src_supplier": [
            (
                key,
                *sample_texts(2),
                sample_foreign_key(nation_keys),
                choice(PHONES),
                choice(AMOUNTS),
                choice(TEXTS),
            )
            for key in supplier_keys
        ],
        "src_partsupp": [
            (part_key, supplier_key, 5, choice(AMOUNTS), choice(TEXTS))
            for part_key in [*part_keys, 9001]
            for supplier_key in (0, 1, 9001)
        ],
        "order_feed": make_change_feed(order_keys, make_order),
        "customer_feed": make_change_feed(customer_keys, make_slowly_changing_customer),
        "line_export": [make_export_record(record_id) for record_id in range(900)],
        "run_metadata": [(run_id, make_run_payload()) for run_id in run_ids],
        "region": [(0, "NORTH")],
        "nation": [(0, "Nation 0", 0)],
        "customer": [
            (key, choice(TEXTS), sample_foreign_key(nation_keys))
            for key in customer_keys
        ],
        "orders": [
            (
                key,
                sample_foreign_key(customer_keys),
                "O",
                choice(FLOAT_PRICES),
                choice(timestamps),
                choice(TEXTS),
            )
            for key in order_keys
        ],
        "lineitem": [row[:4] for row in line_items],
    }
