"""A small test dataset of edge cases. All data, including the malformed values, is synthetic.

Ids are not contiguous, one turbine never reports and one is missing from the register. The time
range starts and ends partway through a day, crosses a week boundary and skips a day. On one day all
turbines report identical power. A third of the raw rows are duplicates of a single turbine-hour.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_START_TIME = datetime(2024, 8, 29, tzinfo=UTC)
_HOURS = [hour for hour in range(9, 8 * 24 - 7) if hour // 24 != 2]
_CONSTANT_POWER_DAY = 4
_TURBINES_BY_FARM = {
    1: [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 14],
    2: [16, 17, 18, 19],
    7: [31],
    9: [40],
}
_NEVER_REPORTS, _UNLISTED = 40, 7
_READING_COLUMNS = ("wind_speed", "wind_direction", "power_output")

_EDGE_CASE_TEXTS = {
    "timestamp": [
        *(
            None,
            "",
            " ",
            "soon",
            "2024-08-30",
            "2024-8-30 01:00:00",
            "2024-08-30T01:00:00",
        ),
        *("2024-08-30 01:00:00 ", "2024-02-30 01:00:00", "2024-08-30 24:00:00"),
        *("2024-08-30 01:30:00", "2000-01-01 00:00:09", "1969-12-31 23:59:59"),
    ],
    "turbine_id": [
        *(None, "", "x", "1.0", "-4", "0", " 002 ", "+3", "\t3", "٣", "7", "17"),
        *("9223372036854775807", "-9223372036854775808", "9223372036854775808"),
    ],
    **dict.fromkeys(
        _READING_COLUMNS,
        [
            *(
                None,
                "",
                "  ",
                "\t",
                "nan",
                "-nan",
                "-INF",
                "+Infinity",
                "1e999",
                "3,5",
                "3 MW",
            ),
            *(
                "3d",
                "0x1p1",
                "1.2.3",
                "e",
                " 2. ",
                ".5",
                "+25e-1",
                "0",
                "10",
                "60",
                "359",
                "359.5",
            ),
            *("-0.001", "９"),
        ],
    ),
    "_rescued_data": [
        *(
            "",
            "  ",
            "{}",
            '{"a":"1","a":"2"}',
            '{"A":1," a":{"b":2}}',
            '{"é😀":null}',
            '{"a":',
        ),
        *('{"a":1} x', "[1]", "null", "{'a':1}"),
    ],
    "source_file": [
        *(
            "data_group_1.csv",
            "a/old_data_group_01.csv",
            "a/data_group_2.csv",
            "DATA_GROUP_1.CSV",
        ),
        *(
            "data_group_1.csv/",
            "a/data_group_1.csv\n",
            "a/data_group_99999999999999999999.csv",
            "",
        ),
    ],
}


def write_edge_case_fleet(
    output_dir: Path, seed: int = 0, *, without_rows: bool = False
) -> None:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    tables = {
        "turbines": _make_register(),
        "turbine_readings": readings,
        "turbine_raw": _make_raw_rows(rng, readings),
        "turbine_backfill": _make_backfill(rng, readings),
        "inspections": _make_inspections(rng),
        "turbine_limits": [
            {"turbine_id": turbine, "cut_in_speed": cut_in, "cut_out_speed": cut_out}
            for turbine, cut_in, cut_out in (
                (1, 3.0, 25.0),
                (2, None, 9.0),
                (3, 4.5, None),
            )
        ],
        "landing_files": _make_landing_files(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.slice(0, 0) if without_rows else table, output_dir / f"{name}.parquet"
        )


def _make_register() -> list[dict]:
    specs = [
        ("Bris 3", 3.0),
        ("Bris 3", 3.0),
        ("Søndenvind", 4.5),
        (None, 3.0),
        ("Bris 3", None),
    ]
    return [
        {
            "turbine_id": turbine,
            "farm_id": farm,
            "model": model,
            "rated_power_mw": rated_power,
        }
        for farm, turbines in _TURBINES_BY_FARM.items()
        for turbine in turbines
        for model, rated_power in [("Bris 3", 0.0) if farm == 7 else specs[turbine % 5]]
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    turbines = {turbine for farm in _TURBINES_BY_FARM.values() for turbine in farm} - {
        _NEVER_REPORTS
    }
    rows = []
    for turbine in sorted({*turbines, _UNLISTED}):
        outage_start = rng.choice(_HOURS)
        for hour in _HOURS:
            if (
                rng.random() < 0.06
                or outage_start <= hour < outage_start + 3 * turbine % 40
            ):
                continue
            values = dict(
                zip(
                    _READING_COLUMNS, _simulate_reading(rng, turbine, hour), strict=True
                )
            )
            for index, name in enumerate(_READING_COLUMNS):
                if rng.random() < 0.05 or (turbine, hour // 24) == (4 + index, 3):
                    values[name] = None
            event_time = _START_TIME + timedelta(hours=hour)
            ingested_at = _START_TIME + timedelta(
                days=hour // 24 + rng.choice([0, 1, 1, 1, 2, 6])
            )
            rows.append(
                {
                    "turbine_id": turbine,
                    "timestamp": event_time,
                    **values,
                    "ingestion_timestamp": ingested_at,
                }
            )
    return rows


def _simulate_reading(
    rng: random.Random, turbine: int, hour: int
) -> tuple[float, float, float]:
    speed = 8 + 4 * math.sin(hour / 7 + turbine / 9) + rng.gauss(0, 0.15)
    direction = (hour * 5 + rng.gauss(0, 9) + (170 if turbine == 9 else 0)) % 359
    power = speed**2 / 40 * {2: 0.0, 3: 0.6}.get(turbine, 1.0)
    if turbine == 11 or (turbine == 12 and 20 <= hour < 31):
        speed = 6.3
    return (
        round(speed, 2),
        round(direction, 0),
        2.5 if hour // 24 == _CONSTANT_POWER_DAY else round(power, 3),
    )


def _to_raw_row(rng: random.Random, reading: dict, dirt: float) -> dict:
    turbine = reading["turbine_id"]
    clean_row = {
        "timestamp": f"{reading['timestamp']:%Y-%m-%d %H:%M:%S}",
        "turbine_id": str(turbine),
        **{
            name: None if reading[name] is None else str(reading[name])
            for name in _READING_COLUMNS
        },
        "_rescued_data": None,
        "source_file": f"{rng.choice('aab😀～')}/data_group_{(turbine + 4) // 5}.csv",
    }
    return {
        name: rng.choice(_EDGE_CASE_TEXTS[name]) if rng.random() < dirt else text
        for name, text in clean_row.items()
    }


def _make_raw_rows(rng: random.Random, readings: list[dict]) -> list[dict]:
    with_duplicates = readings + rng.choices(readings, k=len(readings) // 3)
    rows = [
        _to_raw_row(rng, reading, dirt=0.03)
        | {
            "source_file_modified_at": rng.choice(
                [None, _START_TIME, reading["timestamp"]]
            ),
            "ingestion_timestamp": reading["ingestion_timestamp"]
            + timedelta(microseconds=rng.choice([0, 0, rng.randrange(60)])),
            "run_id": rng.choice(["morning", "evening"]),
        }
        for reading in with_duplicates + readings[:1] * (len(with_duplicates) // 2)
    ]
    rng.shuffle(rows)
    return rows


def _make_backfill(rng: random.Random, readings: list[dict]) -> list[dict]:
    null_power_rows = [
        row | {"power_output": None} for row in readings if row["turbine_id"] == 10
    ][:40]
    rows = [
        _to_raw_row(rng, reading, dirt=0.05)
        | {"nacelle_temp": rng.choice([None, "", "41.5"])}
        for reading in null_power_rows * 3 + rng.choices(readings, k=300)
    ]
    rows[0]["source_file"] = None
    return [
        {name: text for name, text in row.items() if name != "_rescued_data"}
        for row in rows
    ]


def _make_inspections(rng: random.Random) -> list[dict]:
    inspected_turbines = rng.choices(
        [1, 2, 2, 3, 3, 4, 6, _UNLISTED, 8, 16, _NEVER_REPORTS], k=160
    )
    return [
        {
            "inspection_id": inspection_id,
            "turbine_id": turbine,
            "inspected_on": _START_TIME.date() + timedelta(days=rng.randrange(8)),
            "fault_found": rng.choice([turbine in (2, 3)] * 8 + [None, True]),
        }
        for inspection_id, turbine in enumerate(inspected_turbines)
    ]


def _make_landing_files() -> list[dict]:
    header = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
    ts1 = "2024-09-10 00:00:00"
    ts2 = "2024-09-10 01:00:00"
    base_csv = f"{header}\n{ts1},1,7,10,1.5\n{ts1},2,x,10,1\n"
    versions = [
        ("a/data_group_1.csv", 0, base_csv),
        ("a/data_group_1.csv", 25, f"{base_csv}{ts2},1,8,20,9\n"),
        (
            "a/data_group_1.csv",
            26,
            f"{base_csv}{ts2},1,8,20,2\n{header}\n\n  \n,,\n{ts2},3",
        ),
        (
            "a/data_group_1.csv",
            50,
            f"turbine_id,timestamp,power_output\r\n1,{ts2},2.5\r\n",
        ),
        (
            "b c/data_group_2.csv",
            1,
            f'﻿"timestamp",{header[10:]}\r\n"{ts1}","6",7,"1,5",""',
        ),
        (
            "b c/data_group_2.csv",
            49,
            f'{header},note\n{ts1},6,7,5,1,\n{ts1},8,7,5,1,"a, b"\n',
        ),
        (
            "ü+%20[1]{2}*/data_group_1.csv",
            2,
            f"{header}\n{ts1},1,7,10,4,\n{ts1},4,7,10,4,,x\n",
        ),
        (
            "ü+%20[1]{2}*/data_group_1.csv",
            51,
            f"{header}\n{ts1},5,7,10,4\n{ts1},5,7,10,4\n",
        ),
        ("day=1/data_group_3.csv", 3, ""),
        (
            "day=1/data_group_3.csv",
            52,
            f"Timestamp, turbine_id,,power_output\n{ts1},11,,3\n",
        ),
        ("header only.csv", 4, header),
        ("mark only.csv", 5, "﻿"),
        ("no header.csv", 53, f"\n{header}\n"),
    ]
    start = datetime(2024, 9, 11, tzinfo=UTC)
    return [
        {
            "file_path": path,
            "modified_at": start + timedelta(hours=hours),
            "content": content,
        }
        for path, hours, content in versions
    ]
