"""Generate small synthetic tables with a high density of edge cases.

Values have low cardinality, so ties, duplicates and nulls are frequent. Timestamps advance by
exactly the jobs' thresholds, or a microsecond more, from a few base timestamps: the report window
boundaries, the cutoff dates, and the DST transitions in Amsterdam and Los Angeles.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    airport,
    booking,
    message,
    make_line_rows,
    passenger_of,
    product_of,
    make_event_row,
    write_tables,
)

BASE_TIMESTAMPS = [
    datetime(2017, 12, 8, 23),
    datetime(2018, 7, 1),
    datetime(2019, 3, 10, 2),
    datetime(2019, 6, 30, 23, 15),
    datetime(2019, 7, 1),
    datetime(2019, 10, 27),
    datetime(2019, 11, 3, 8, 30),
    datetime(2020, 3, 10, 23, 15),
]
TIME_STEPS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 30, 45, 45, 24 * 60, 72 * 60)
]
LEAD_TIMES = [timedelta(days=days) for days in (0, 0, 1, 7, 14, 30, 90, 180)]
INVALID_TIMESTAMPS = [None, "", "TBD", "2019-07-01 10:00:00"]
INVALID_TIMESTAMPS += ["2019-02-30T10:00:00Z", "2019-07-01T27:00:00Z"]

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
PASSENGERS = ["agency"] * 6 + [
    "A",
    "A",
    "a",
    "B",
    "C",
    "",
    " ",
    None,
    "\uff21",
    "\U0001d4b3",
]
ERASED_PASSENGERS = ["agency", "B", "B", "\U0001d4b3", "", " ", None]
ERASED_PASSENGERS += ['relay said "stop", path C:\\feed\\ again']
STATUSES = ["CONFIRMED"] * 9 + ["CANCELLED"] * 4
STATUSES += ["WAITLISTED", "REQUESTED", "REFUSED", "confirmed", "", None]
CARRIERS = ["KL"] * 9 + ["Q0", "Q0", "kl", "", None]
ROUTES = [("AMS", "JFK"), ("JFK", "AMS")] * 4 + [
    ("LHR", "AMS"),
    ("AMS", "NRT"),
    ("NRT", "LHR"),
] * 2
ROUTES += [
    ("AMS", code) for code in ("TWO", "BAD", "ZZZ", "NIL", "EST", "AMS", "", None)
]
ROUTES += [
    ("TWO", "JFK"),
    ("JFK", "TWO"),
    ("EST", "WST"),
    ("ams", "NRT"),
    (None, "JFK"),
]

AIRPORTS = [
    airport(
        "AMS", "Netherlands", "Europe/Amsterdam", airport_id=1, lat=52.25, lon=4.75
    ),
    airport(
        "AMS", "Netherlands", "Europe/Amsterdam", airport_id=1, lat=52.25, lon=4.75
    ),
    airport(
        "ams", "netherlands", "europe/amsterdam", airport_id=2, lat=52.25, lon=4.75
    ),
    airport(
        "JFK", 'States, "United"', "America/New_York", airport_id=3, lat=40.6, lon=-73.8
    ),
    airport("LHR", " Britain\\ ", "Europe/London", airport_id=4, lat=51.5, lon=-0.5),
    airport("NRT", "日本", "Asia/Tokyo", airport_id=5, lat=35.8, lon=140.4),
    airport(
        "TWO", "Netherlands", "Pacific/Kiritimati", airport_id=6, lat=52.0, lon=4.4
    ),
    airport("TWO", "Belgium", "Pacific/Pago_Pago", airport_id=6, lat=51.2, lon=4.5),
    airport("BAD", "", "Outland/Central", airport_id=7, lat=95.0, lon=0.0),
    airport("BAD", "", "+02:00", lat=float("nan"), lon=0.0),
    airport("NIL", None, "PST", lat=10.0),
    airport("EST", "Fiji", "Asia/Kathmandu", airport_id=8, lat=-16.5, lon=179.8),
    airport("WST", "Fiji", None, airport_id=9, lat=-16.5, lon=-179.8),
    airport("PL1", "Arctic", "UTC", lat=89.6, lon=10.0),
    airport("PL2", "Arctic", "UTC", lat=89.6, lon=-170.0),
    airport(None, "Netherlands", "Europe/London", airport_id=2**40),
]

AIRPORT_LINES = [
    '1,,,"Netherlands","AMS",,52.25,4.75,,,,"Europe/Amsterdam"',
    '1,"",\\N,"Netherlands","AMS","\\N",52.25,4.75,\\N,\\N,,"Europe/Amsterdam",,,"spare"',
    '3,"Old name","New York","States, \\"United\\"","JFK","KJFK",40.6,-73.8,13,-5,"A"',
    '3," Kennedy ","New York","States, \\"United\\"","JFK",,n/a,-73.8,12 ft,-5,,"America/New_York"',
    '5,"Narita","Tōkyō","日本","NRT",\\N,35.8,140.4,141,9,"U","Asia/Tokyo",airport,"registry"',
    '5,"Narita","Tōkyō","日本","NRT",\\N,35.8,140.4,141,9,"U","Asia/Tokyo",airport,"registry"',
    '6,,,"Belgium","TWO",,51.2,4.5,,,,"Pacific/Pago_Pago"',
    '70,"New","Town","Fiji","EST",,-16.5,179.8,3,5.75,"N","Outland/Central"',
    'new,"No id","Town","Fiji","WST"',
    '99999999999,"Id too large"',
    "",
    "   ",
]

WINDOWS = [
    ("2017-12-09", "2020-03-10"),
    ("2019-07-01", "2019-07-01"),
    ("2019-07-01", "2019-07-01"),
    ("2019-06-30", "2019-11-03"),
    ("1990-01-01", "2199-12-31"),
    ("2015-01-01", "2015-12-31"),
    ("2019-09-30", "2019-07-01"),
    ("2019-7-1", "2019-12-31"),
    ("2019-07-01 ", "2019-12-31"),
    ("2019-02-01", "2019-02-30"),
    (None, "2019-12-31"),
    ("2019-01-01", None),
]


def _format_random_timestamp(rng: Random, timestamp: datetime) -> str | None:
    """Format a timestamp in a random feed format, occasionally returning an invalid value."""
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    suffix, offset_minutes = rng.choice(
        [("Z", 0)] * 9 + [("", 0), ("+05:30", 330), ("-08:00", -480)]
    )
    return (timestamp + timedelta(minutes=offset_minutes)).isoformat() + suffix


def _step(rng: Random) -> timedelta:
    return rng.choice(TIME_STEPS) + timedelta(microseconds=rng.random() < 0.1)


def _generate_travel_record(rng: Random) -> list[dict]:
    """Generate booking rows for a passenger's consecutive flights, with a few events per flight."""
    rows, passenger = [], rng.choice(PASSENGERS)
    departure_time = rng.choice(BASE_TIMESTAMPS) + timedelta(
        days=rng.choice([0, 0, 0, 7, 14, 60])
    )
    origin, destination = rng.choice(ROUTES)
    for _ in range(rng.randint(1, 3)):
        arrival_time = departure_time + _step(rng)
        event_time = departure_time - rng.choice(LEAD_TIMES)
        flight = {
            "operating_airline": rng.choice(CARRIERS),
            "origin_airport": origin,
            "destination_airport": destination,
            "departure_datetime": _format_random_timestamp(rng, departure_time),
        }
        for _ in range(rng.randint(1, 4)):
            row = booking(
                **flight,
                passenger_uci=passenger,
                event_timestamp=_format_random_timestamp(rng, event_time),
                passenger_age=rng.choice([None, -1, 0, 35, 120, 121]),
                passenger_type=rng.choice(["ADT", "ADT", "CHD", "INF", "adt", None]),
                booking_status=rng.choice(STATUSES),
                arrival_datetime=_format_random_timestamp(
                    rng, arrival_time + _step(rng) * (rng.random() < 0.2)
                ),
                execution_datetime=event_time + _step(rng) - _step(rng),
            )
            if rng.random() < 0.05:
                row["arrival_date"] = rng.choice(
                    [None, rng.choice(BASE_TIMESTAMPS).date()]
                )
            rows.append(row)
            event_time += _step(rng)
        departure_time = arrival_time + _step(rng)
        connecting_routes = [route for route in ROUTES if route[0] == destination]
        origin, destination = rng.choice(connecting_routes or ROUTES)
    return rows


def _generate_message(rng: Random, row: dict, all_rows: list[dict]) -> dict:
    """Generate an event for a row, sometimes with extra, null or missing passengers and products."""

    def generate_array(make_element) -> list | None:
        extra_rows = rng.sample(all_rows, rng.choice([0, 0, 0, 0, 1, 2]))
        elements = [make_element(source_row) for source_row in (row, *extra_rows)]
        return rng.choice(
            [elements] * 20 + [elements * 10, [None, *elements], [{}], [], None]
        )

    return message(
        row["event_timestamp"], generate_array(passenger_of), generate_array(product_of)
    )


def _generate_raw_line(rng: Random, payload: dict) -> str:
    """Serialize an event to JSON, sometimes returning a deliberately corrupted or empty line."""
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    corrupted_lines = [
        "",
        "  ",
        f"  {text} ",
        text[: rng.randrange(1, len(text))],
        text[rng.randrange(1, len(text)) :],
        text + text,
        f"[{text}]",
        "null",
        'relay said "stop", path C:\\feed\\',
        '{"heartbeat": [[1, true], {"a.b": null, "a": {"b": 2.5}}]}',
        '{"event": "none"}',
        text.replace('"age": ', '"age": "41", "years": '),
        text.replace('"uci": ', '"uci": 17, "was": '),
    ]
    return text if rng.random() < 0.7 else rng.choice(corrupted_lines)


def write_edge_case_tables(data_dir: Path, seed: int, num_records: int = 250) -> str:
    rng = Random(seed)
    rows = [row for _ in range(num_records) for row in _generate_travel_record(rng)]
    reloaded_rows = [
        row | {"execution_datetime": rng.choice(BASE_TIMESTAMPS)} for row in rows[::9]
    ]
    booking_rows = rng.sample(rows, len(rows) * 9 // 10) + rows[::13] + reloaded_rows

    events = [
        (_generate_message(rng, row, rows), row["execution_datetime"]) for row in rows
    ]
    events += events[::7] + [({"timestamp": None, "event": None}, BASE_TIMESTAMPS[0])]
    rng.shuffle(events)
    lines = [
        line
        | {
            "source_file": rng.choice(["a.json", "A.json", " b,c "]),
            "received_at": received_at,
        }
        for line, (_, received_at) in zip(
            make_line_rows(
                _generate_raw_line(rng, payload) for payload, _ in events[::2]
            ),
            events,
        )
    ]
    repairs = [
        {"line_id": rng.choice([None, *range(len(lines))]), "raw_line": text}
        for payload, _ in events
        for text in [rng.choice([None, *[_generate_raw_line(rng, payload)] * 9])]
    ]
    seat_blocks = [
        row | {"seats": rng.choice([None, -1, 0, 0, 0, 1, 1, 2, 6])}
        for row in rows[::3]
    ]
    return write_tables(
        data_dir,
        bookings=booking_rows,
        booking_events=[
            make_event_row(event_id, *event) for event_id, event in enumerate(events)
        ],
        booking_lines=lines,
        repaired_lines=[
            row | {"repair_id": repair_id} for repair_id, row in enumerate(repairs)
        ],
        flight_capacity=[
            row | {"block_id": block_id} for block_id, row in enumerate(seat_blocks)
        ],
        erasure_requests=[{"passenger_uci": uci} for uci in ERASED_PASSENGERS],
        airports=AIRPORTS,
        airport_lines=make_line_rows(AIRPORT_LINES),
        run_parameters=[
            {"run_id": run_id, "start_date": start, "end_date": end}
            for run_id, (start, end) in enumerate(WINDOWS)
        ],
    )
