"""Small synthetic input tables with far more dirty data and skew than the real ones."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from lullcast import schemas
from tests.samples import (
    MICROSECOND,
    make_arrow_table,
    at,
    cell_hour,
    make_payload_body,
    location,
    reading,
    unit_xml,
)

ZONES = ("DE", "FR", "de", "01", "Å/1")
# Covers the end of daylight saving time, a month boundary and two time block boundaries.
FIRST_HOUR, LAST_HOUR = 7 * 24, 40 * 24
SCHEMAS = {
    "raw_weather": schemas.LANDED_WEATHER_SCHEMA,
    "raw_generation": schemas.PLAIN_GENERATION_SCHEMA,
    "forecast_payloads": schemas.FORECAST_PAYLOADS_SCHEMA,
    "generation_reports": schemas.GENERATION_REPORTS_SCHEMA,
    "register_records": schemas.REGISTER_RECORDS_SCHEMA,
    "register_updates": schemas.REGISTER_UPDATES_SCHEMA,
    "grid_cells": schemas.GRID_CELLS_SCHEMA,
    "bidding_zones": schemas.BIDDING_ZONES_SCHEMA,
    "postcode_centroids": schemas.POSTCODE_LINES_SCHEMA,
    "interconnectors": schemas.INTERCONNECTORS_SCHEMA,
    "zone_demand": schemas.ZONE_DEMAND_SCHEMA,
    "generation_history": schemas.GENERATION_HISTORY_SCHEMA,
}


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Those missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    neighbours = ["FR, 01 ,,DE", "DE,\tde,XX", None, "Å/1,Å/1", ""]
    postcodes = ["1067", "01067", "99999", "123456", "555 ", None, "77777"]
    return {
        "raw_weather": _add_skew(_make_weather_rows(rng)),
        "raw_generation": _add_skew(_make_generation_rows(rng)),
        "forecast_payloads": _add_skew(_make_payload_rows(rng)),
        "generation_reports": _add_skew(_make_report_rows(rng)),
        "register_records": [
            (n, n % 150, _make_register_file_name(rng), _make_register_record(rng))
            for n in range(400)
        ],
        "register_updates": _add_skew(
            [
                (
                    n,
                    rng.randrange(170),
                    at(rng.randrange(3)),
                    _make_register_record(rng),
                )
                for n in range(150)
            ]
        ),
        "grid_cells": [
            (
                zone,
                cell,
                50 + cell / 2,
                8 + zone_index % 4 / 2,
                0.0 if zone == "01" else 30.0,
                20.0,
            )
            for zone_index, zone in enumerate(ZONES)
            for cell in range(2)
        ],
        "bidding_zones": [
            (zone, f"{zone}_code", text) for zone, text in zip(ZONES, neighbours)
        ],
        "postcode_centroids": [
            (line, postcode, None if postcode == "77777" else 49.75 + line / 4, 8.25)
            for line, postcode in enumerate(postcodes)
        ],
        "interconnectors": [
            (line, *rng.choices((*ZONES, "XX"), k=2), rng.choice([None, 0.0, 1.5, 4.0]))
            for line in range(20)
        ],
        "zone_demand": _add_skew(_make_hourly_versions(rng, FIRST_HOUR, [60.0, 50.0])),
        "generation_history": _add_skew(
            _make_hourly_versions(rng, -350 * 24, [30.0, 5.0, 100.0])
        ),
    }


def _add_skew(rows: list) -> list:
    """Append duplicates of the middle row so that they make up a third of the table."""
    return rows + [rows[len(rows) // 2]] * (len(rows) // 2)


def _wind_speed(zone: str, hour: float) -> float:
    return 22 + 18 * math.sin(hour / 20 + len(zone) / 3 + ord(zone[0]) / 90)


def _solar_radiation(hour: float) -> float:
    return max(0.0, 150 * math.sin((hour % 24 - 6) / 12 * math.pi))


def _make_weather_rows(rng: random.Random) -> list[dict]:
    rows = []
    for zone_index, zone in enumerate((*ZONES, "XX")):
        for day in range(20, 28):
            pulled_at = at(day * 24 + rng.choice([0, 0, 2.5, 10, 25]))
            pulled_at += rng.choice([0, 1]) * MICROSECOND
            hours = [*range(day * 24, day * 24 + 80), day * 24 + 70.5, None]
            for hour in rng.sample(hours, 81) + rng.sample(hours, 2):
                for lat in rng.choice([(50.0, 50.5)] * 4 + [(50.0, 51.0)])[
                    : 1 + day % 3
                ]:
                    row = cell_hour(
                        hour, pulled_at, zone, lat=lat, lon=8 + zone_index % 4 / 2
                    )
                    row["wind_mw"] = 0.0 if zone == "01" else lat - 49
                    for name in schemas.WEATHER_VARIABLES:
                        baseline = (
                            _wind_speed(zone, hour or 0)
                            if "wind" in name
                            else _solar_radiation(hour or 0)
                        )
                        anomaly = rng.choice([None, -5.0, 500.0])
                        is_anomaly = rng.random() < 0.01
                        row[name] = (
                            anomaly
                            if is_anomaly
                            else round(baseline * rng.gauss(1, 0.1), 1)
                        )
                    rows.append(row)
    return rows


def _make_generation_rows(rng: random.Random) -> list[dict]:
    rows = []
    for zone in (*ZONES, "XX"):
        outage_start = rng.randrange(FIRST_HOUR, LAST_HOUR)
        step = 1 if zone == "FR" else 4
        for quarter_hour in range(
            4 * FIRST_HOUR, 4 * (LAST_HOUR - 20 * len(zone)), step
        ):
            hour = quarter_hour / 4
            if 0 <= hour - outage_start < 5 + len(zone) or rng.random() < 0.002:
                continue
            for delay_days in rng.choice([(1,)] * 8 + [(1, 1), (0, 1), (1, 2, 5)]):
                onshore = (
                    rng.choice([1.0, 1.0, 1.1]) * _wind_speed(zone, hour) ** 3 / 1500
                )
                row = reading(
                    None if rng.random() < 0.001 else hour,
                    (hour // 24 + delay_days) * 24 + 1,
                    zone,
                    onshore=1.5 if hour % 100 < 6 else round(onshore, 2),
                    offshore=rng.choice([None, 0.0]),
                    solar=(
                        None
                        if rng.random() < 0.001
                        else round(_solar_radiation(hour) / 30, 2)
                    ),
                )
                row["fossil_gas_actual_aggregated"] = rng.choice([None, -1.0, 7.5])
                row["hydro_pumped_storage_actual_consumption"] = 2.0
                rows.append(
                    {schemas.plain_name(name): value for name, value in row.items()}
                )
    return rows


def _make_hourly_versions(
    rng: random.Random, first_hour: int, baseline_mw: list[float]
) -> list[tuple]:
    rows = []
    for zone in (*ZONES[:3], "XX"):
        for hour in (*range(first_hour, first_hour + 30 * 24), first_hour + 0.5, None):
            first_mw = round(baseline_mw[0] * _wind_speed(zone, hour or 0) / 22, 1)
            for pull_offset in rng.choice([(0,)] * 8 + [(0, 0), (0, 1)]):
                other_mw = (
                    rng.choice([None, 0.0]) if rng.random() < 0.003 else mw
                    for mw in baseline_mw[1:]
                )
                version_key = zone, at(hour), at(LAST_HOUR + pull_offset)
                rows.append((*version_key, first_mw + rng.randrange(2), *other_mw))
    return rows


def _make_payload_rows(rng: random.Random) -> list[tuple]:
    times = ("2026-10-25T00:00", "2026-10-25T01:00")
    locations = [
        location(*times, wind_speed_120m=[1, None], direct_radiation=[0.5, 2])
    ] * 8 + [
        location(*times, wind_speed_10m=None),
        location(*times, wind_speed_10m=[1]),
        location(*times, wind_speed_10m=[1, "2"]),
        location("2026-02-30T00:00"),
        location(5),
        location(),
        {"hourly": None},
    ]
    bodies = [
        make_payload_body(*rng.choices(locations, k=rng.randrange(4)))
        for _ in range(60)
    ]
    return [
        (payload_id, rng.choice((*ZONES, "XX")), at(570 + payload_id % 9), body)
        for payload_id, body in enumerate(
            [*bodies, None, "", '{"error": true}', '[{"hourly": {"ti']
        )
    ]


def _make_report_rows(rng: random.Random) -> list[tuple]:
    times = [
        f"2026-10-{day}T{hour:02}:00:00+0{offset}:00"
        for day in (24, 25, 26)
        for hour in (0, 1, 2, 23)
        for offset in (1, 2)
    ]
    times += [None, "n/a", "2026-10-25T02:00:00", "2026-10-32T02:00:00+01:00"]
    production_types = [
        "Solar",
        "solar",
        "Wind Onshore",
        "Nuclear",
        "Tidal.Wave",
        "zone",
        "",
        None,
    ]
    directions = ["Actual Aggregated"] * 3 + ["", None]
    return [
        (
            rng.choice(("DE", "01", "XX")),
            at(rng.choice([577, 598.5, 599, 605])),
            *map(
                rng.choice,
                (times, production_types, directions, [None, -1.0, 3.0, 4.5]),
            ),
        )
        for _ in range(1200)
    ]


def _make_register_file_name(rng: random.Random) -> str:
    suffixes = [
        "Wind",
        "Wind",
        "Solar_2",
        "Solar_02",
        "Solar_10",
        "Solar_1200",
        "Solar_x",
        "Biomasse",
    ]
    return f"Einheiten{rng.choice(suffixes)}.xml"


def _make_register_record(rng: random.Random) -> str | None:
    edge_case_latitudes = ["50.25", "-0.25", "95", "5N", "", None]
    xml = unit_xml(
        tag=rng.choice(
            ["EinheitSolar"] * 4 + ["EinheitWind"] * 2 + ["EinheitBiomasse"]
        ),
        status=rng.choice(["35"] * 12 + [" 35", "31", None]),
        kw=rng.choice(
            [f"{rng.uniform(1, 3000):.3f}"] * 12 + ["0", " 7.5 ", "1,5", "", None]
        ),
        lat=rng.choice([f"{rng.uniform(49, 52):.5f}"] * 5 + edge_case_latitudes),
        lon=rng.choice([f"{rng.uniform(7, 10):.5f}"] * 6 + ["368.0", None]),
        plz=rng.choice(["1067", " 01067 ", "123456", "77777", "555", "", None]),
    )
    start_date = rng.choice(
        ["2020-02-29", "2021-02-29", "2020-02", "2020-02-01", "2024-05-31"]
    )
    xml = xml.replace(
        "><", f"><Inbetriebnahmedatum>{start_date}</Inbetriebnahmedatum><", 1
    )
    return rng.choice([xml] * 20 + [xml[:-3], None])
