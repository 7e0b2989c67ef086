"""Small synthetic versions of the standard tables, covering edge cases."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, at
from zonewatt import schemas

NAN = math.nan
PUNCTUATED_ZONE = 'A "B", C\\'

ZONE_COORDS = {
    "NORTH": "[42.0, -80.0]",
    "north": "[42, -80, 120]",
    "ÉST": '["37.5", " -78.5\\t"]',
    PUNCTUATED_ZONE: "[3.75e1, -78.5]",
    "": "[37.5, -78.5]",
    " FLAT ": "[42.02, -80.0]",
    "CHAINED": "[42.04, -80.0]",
    "DAYTIME": "[0, 5]",
    "MIDWAY": "[10.0, 20.0]",
    "EAST_EDGE": "[0, 179.99]",
    "WEST_EDGE": "[0, -179.99]",
    "POLE_A": "[89.995, 0]",
    "POLE_B": "[89.995, 180]",
    "SWAPPED": "[-100.0, 42.0]",
    "SHORT": "[40.0]",
    "TEXT": '["x", -70.0]',
    "TRUTH": "[true, 1]",
    "HUGE": "[1e999, 1]",
    "QUOTED": '"[42.0, -80.0]"',
    "OBJECT": '{"0": 1, "1": 2}',
    "BROKEN": "[42.0, -80.0",
    "TRAILING": "[42.0, -80.0] x",
    "NOTHING": None,
}

EDGE_CASE_LINES = [
    ("2025-11-02 01:00:00", "NORTH", "70"),
    ("2025-11-02 01:00:00", "NORTH", "71"),
    ("2025-03-09 02:00:00", "NORTH", "80"),
    ("3/9/2025 2:30:00 AM", "north", "81"),
    ("2025-03-09T03:00:00", "NORTH", "82"),
    ("2025-10-20 14:30:00", "\xa0north\t", " 1.2e2 "),
    ("2025-11-05 14:30:00", "NORTH", "+.5"),
    (" 2024-11-04 05:00:00 ", "NORTH", "90."),
    ("2024-11-04 06:00:00", "FLAT", "0"),
    ("2025-11-05 03:00:00", " \t", "-0"),
    ("2025-11-05 04:00:00", " ", "-12"),
    ("2025-11-05 04:00:00", " NA", "5"),
    ("2025-11-06 04:00:00", PUNCTUATED_ZONE, "2.5"),
    ("2025-11-06 05:00:00", "TWO\nLINES", "3.5"),
    ("2025-11-20 00:00:00", "NA", "5"),
    ("2019-01-01 00:00:00", None, "5"),
    *(
        (time, "NORTH", "5")
        for time in (None, "", "2025-02-29 00:00:00", "2025-11-03", "junk")
    ),
    *(
        ("2025-09-01 00:00:00", "NORTH", mw)
        for mw in (None, "", "NaN", "1e999", "1,204", "5d")
    ),
]

LOAD_FILES = {
    "load_metered_10.csv": "\ufeff\r\nMW,Load_Area,Datetime_Beginning_EPT,mw\r\n"
    '1,north,2025-11-03 00:00:00,9\r\n\r\n"2","a ""b"", c","11/3/2025 1:00:00 AM"\r\n3,short\r\n',
    "load_metered_8.csv": "note,datetime_beginning_ept,load_area,mw\n"
    '"x,y",2025-11-03 00:00:00,NORTH,7,surplus\nnote,datetime_beginning_ept,load_area,mw\n'
    ',2025-11-10 00:00:00, NORTH ,4\n,2025-11-10 00:00:00,"",\n,2025-11-10 00:00:00, NORTH ,4',
    "load_metered_a b+%é.csv": "datetime_beginning_ept,load_area,mw\n2025-11-04 00:00:00,ÉST,5\n",
    "load_metered_padded.csv": "datetime_beginning_ept,load_area, mw\n2025-11-03 00:00:00,X,1\n",
    "load_metered_header.csv": "datetime_beginning_ept,load_area,mw\n",
    "load_metered_empty.csv": "",
    "load_metered_blank.csv": "\n \t\r\n",
    "LOAD_METERED_1.csv": "datetime_beginning_ept,load_area,mw\n2025-11-03 00:00:00,X,1\n",
    "load_metered_1.csv.bak": "mw\n1\n",
}

WEATHER_FILES = {
    "a.csv": "fetch_time,zone,timestamp,temp,temp\nx,N,2025-01-01 00:00:00, 1.5 ,9\nx,N,junk,2,9\n",
    "b.csv": 'Obs_Time,rhum,Temp\r\n1/2/2025 3:00:00 PM,"70",1\r\n2025-01-02T16:00:00,NaN,1\r\n',
    "c.csv": "timezone,time,zone,temp\nUTC,2025-01-01 00:00:00,N,1\n",
    "d.csv": "day,zone,temp\n2025-01-01 00:00:00,N,1\n",
    "e.csv": "",
    "_late/12:00.csv": "time,zone\n2025-01-03 12:00:00, n \n",
}

FORECAST_REQUESTS = [
    ("2025-11-12", " ÉST, ,north,ÉST,\xa0NORTH,nowhere"),
    ("2025-11-02", None),
    (" 3/9/2025 2:30:00 AM ", ""),
    ("2025-11-12", ","),
    ("2025-11-12", " "),
    ("2025-13-01", "NORTH"),
    (None, None),
]

WEATHER_REQUESTS = [
    ("download", "NORTH"),
    ("download", "north", "2025-10-31", "2025-11-01", 1, 99),
    ("download", "ÉST", "", "2025-10-15"),
    ("download", "NORTH", "2025-11-05", "2025-11-01"),
    ("download", "NORTH", " 2025-11-05"),
    ("download", "NORTH", None, "2025-02-30"),
    ("download", "SHORT"),
    ("renew", "NORTH", "junk"),
    ("renew", None, None, None, 2024, 12),
    ("renew", "MIDWAY", None, None, None, 10),
    ("renew", "NORTH", None, None, 999, 1),
    ("renew", "NORTH", None, None, 2025, 13),
    ("Renew", "NORTH"),
    (None, "NORTH"),
]


def _synthetic_temperature(hour: int) -> float:
    return round(15 + 7 * math.sin(hour / 41) + 4 * math.sin(hour * math.pi / 12), 1)


def _generate_load_readings(rng: random.Random) -> list[tuple]:
    lines = []
    for hour in range(24 * 35):
        time = at("2025-10-06", hour)
        base_load = (
            100
            + 20 * math.sin(time.hour / 4)
            + 3 * abs(16 - _synthetic_temperature(hour + 4))
        )
        north_load = base_load + rng.gauss(0, 2) + (900 if rng.random() < 0.01 else 0)
        is_stuck = at("2025-11-02 21:00") <= time <= at("2025-11-03 02:00")
        if not (100 <= hour < 148 or 200 <= hour < 249):
            lines.append((time, "NORTH", "77" if is_stuck else f"{north_load:.2f}"))
        if rng.random() < 0.97 and not 668 <= hour < 676:
            lines.append(
                (
                    time,
                    "ést",
                    f"{base_load * (1 if hour < 400 else 2) + rng.random():.3f}",
                )
            )
        lines.append((time, "FLAT", "0.1"))
        if 8 <= time.hour < 11 and time.weekday() < 2:
            lines.append((time, "DAYTIME", str(rng.randrange(4))))

    rows = [
        ("b.csv", n, str(time), zone, mw, at(time, rng.choice([8, 8, 48, 49, 500])))
        for n, (time, zone, mw) in enumerate(lines)
    ]
    rows += [
        ("b.csv", n, *line, "2025-11-03")
        for n, line in enumerate(EDGE_CASE_LINES, len(rows))
    ]
    for path, received_at in (("a.csv", "2025-11-25"), ("c.csv", "2025-10-30")):
        duplicates = rng.sample([line for line in lines if line[1] != "FLAT"], 60)
        rows += [
            (path, n, str(t), zone, "111", received_at)
            for n, (t, zone, _) in enumerate(duplicates)
        ]
    return rng.sample(rows, len(rows))


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for point in ((42.0, -80.0), (37.5, -78.5)):
        for hour in range(24 * 36):
            if rng.random() < 0.05 or 300 <= hour < 306 or 400 <= hour < 407:
                continue
            time = at("2025-10-06", hour)
            rain = rng.choice([0.0, 0.0, 1.5, -1.0, None])
            temp = rng.choices(
                [_synthetic_temperature(hour), None, NAN, 99.9], [40, 1, 1, 1]
            )[0]
            condition_code = rng.choice([None, *[8.0 if rain == 1.5 else 2.0] * 4])
            rows.append(
                (
                    *point,
                    time,
                    temp,
                    3.0,
                    140.0,
                    rain,
                    5.0,
                    None,
                    condition_code,
                    at(time, 0.5),
                )
            )
            if rng.random() < 0.1:
                issued_at = at(time, rng.choice([1, 48, 49, 600]))
                rows.append(
                    (
                        *point,
                        time,
                        11.0,
                        None,
                        50.0,
                        math.inf,
                        NAN,
                        990.0,
                        None,
                        issued_at,
                    )
                )
    for lat, lon, time in (
        (42.0, -80.0, "2023-06-01 00:30"),
        (42.0, -80.0, "2025-03-09 07:00"),
        (42.0, -80.0, "2025-11-30 23:00"),
        (42.0, -80.0, "2025-12-01 00:00"),
        (-0.0, 5.0, "2025-10-06 12:00"),
        (10.0, 19.75, "2025-01-01"),
        (10.0, 20.25, "2025-01-01"),
        (0.0, -179.9, "2025-01-01"),
    ):
        rows.append((lat, lon, time, 1.0, *[None] * 6, at(time, -2)))
    return rows + rng.sample(rows, 40)


def _generate_forecasts(observations: list[tuple]) -> list[tuple]:
    keys = [
        *dict.fromkeys(row[:3] for row in observations[::5]),
        (1.0, 1.0, "2025-10-07"),
    ]
    values = {
        -1: 5.0,
        0: 6.0,
        24: 7.0,
        24.001: 8.0,
        49: 99.9,
        50: NAN,
        51: math.inf,
        52: None,
    }
    rows = [
        (*key, *[values[lead]] * 7, at(key[2], -lead))
        for key in keys
        for lead in values
    ]
    return rows + rows[::9]


def _generate_archive(observations: list[tuple]) -> list[tuple]:
    times = [
        "2017-12-31 23:00:00",
        "1/1/2018 12:00:00 AM",
        "2024-02-29T12:00:00",
        None,
        "junk",
    ]
    times += ["2025-03-09 02:00:00", "2025-10-31 23:00:00", "2025-11-01 00:00:00"]
    times += ["2025-11-30 23:00:00", "2025-12-01 00:00:00"]
    zones = [
        "NORTH",
        "NORTH",
        "NORTH ",
        "RETIRED",
        None,
        "",
        PUNCTUATED_ZONE,
        "TWO\nLINES",
    ]
    rows = [(time, zone, 1.0, NAN) for time in times for zone in zones]
    return rows + [(str(row[2]), "NORTH", *row[3:10]) for row in observations[::7]]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all nine edge-case tables to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    observations = _generate_observations(rng)
    requests = [
        (n, at("2025-11-01", n), *row) for n, row in enumerate(FORECAST_REQUESTS)
    ]
    tables = {
        "load_readings": (schemas.RAW_LOAD_SCHEMA, _generate_load_readings(rng)),
        "load_files": ("file_name string, content string", LOAD_FILES.items()),
        "zone_coords": ("zone string, coords string", ZONE_COORDS.items()),
        "weather_observations": (schemas.OBSERVATION_SCHEMA, observations),
        "weather_forecasts": (
            schemas.OBSERVATION_SCHEMA,
            _generate_forecasts(observations),
        ),
        "weather_archive": (schemas.ARCHIVE_SCHEMA, _generate_archive(observations)),
        "weather_files": ("file_name string, content string", WEATHER_FILES.items()),
        "forecast_requests": (schemas.FORECAST_REQUEST_SCHEMA, requests + requests[:2]),
        "weather_requests": (
            "request_id bigint, kind string, zone string, start_date string, end_date string, "
            "renew_year int, renew_month int",
            [(n, *row) for n, row in enumerate(WEATHER_REQUESTS)],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
