"""Test data for a small device fleet. All rows are synthetic, including the usernames and corrupted text.

Device 1 is a hot key: it has many events with the same timestamp on a time bucket boundary, and one very long
session. Devices 2 to 6 have regular browsing patterns that a model can learn. The other devices cover edge cases.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabtrail.operators.features import SEGMENT_FEATURES
from tabtrail.sources import schemas

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
SECONDS_PER_DAY = 86_400

SITE_LIST = [
    ("news.example", "News"),
    ("news.example", "News"),
    (" HTTPS://WWW.Code.example:443//\t", " Work "),
    ("\xa0social.example\u2003", "Social Media"),
    ("jobs.social.example", "Work"),
    ("deep.jobs.social.example", "social media"),
    ("CAFÉ.example", 'Food, "Drink"'),
    ("wide.example", "\U0001f3ae Games"),
    ("high.example", "\uff27ames"),
    ("lines.example", "Two\nLines"),
    ("both.example", "News"),
    ("www.both.example", "Work"),
    ("other.example", "Uncategorized"),
    ("example", "Bare Label"),
    ("news.example/path", "With Path"),
    ("www.www.twice.example", "Back\\slash"),
    ("blank.example", " "),
    ("https://", "Nothing Left"),
    (None, "No Domain"),
    ("none.example", None),
    (None, None),
]

DOMAIN_BY_HOUR = {9: "code.example", 13: "news.example", 22: "social.example"}

EDGE_CASE_DOMAINS = [
    *(
        "WWW.News.Example:8080",
        "a.b.news.example",
        "xnews.example",
        "news.example.",
        "guest@news.example",
    ),
    *(
        "jobs.social.example",
        "x.deep.jobs.social.example",
        "Café.EXAMPLE",
        "wide.example",
        "high.example",
    ),
    *(
        "lines.example",
        "both.example",
        "other.example",
        "example",
        "unlisted.example",
        "www.www.twice.example",
    ),
    *(
        " code.example/ ",
        "http://code.example",
        "www.",
        "www.:80",
        ".news.example",
        "[2001:db8::7]:8443",
    ),
    *("", " ", None),
]

EDGE_CASE_URLS = [
    *(
        "",
        "  ",
        "\xa0",
        "about:blank",
        "file:///srv/a.pdf",
        "//bare.example/x",
        " https://padded.example/",
    ),
    *(
        "https://[::1/half",
        "https://[::1]:80/whole",
        "HTTP://Guest:made@up@Host.example:81/A b/{c}|?q=1#f",
    ),
    *(
        "https://host.example",
        "https://host.example/",
        "https://host.example?x=/y",
        "https://host.example#a?b",
    ),
    *(
        "https://host.example/line\nbreak@x",
        "blob:https://host.example/id",
        "1http://host.example/",
        "/",
        "?",
    ),
]

EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-03-14 10:00:00",
        "2025/03/14T10:00:00.5Z",
        "03/14/2025 10:00:00.123456+05:30",
    ),
    *("\t2024-02-29 23:59:59-04:00\n", "2025-03-14 10:00:00-00:30"),
    *(
        "2025-02-30 10:00:00",
        "2025-03-14 24:00:00",
        "2025-03-14 10:00:60",
        "14/03/2025 10:00:00",
    ),
    *(
        "2025-03-14",
        "2025-03-14 10:00",
        "2025-3-14 10:00:00",
        "2025-03/14 10:00:00",
        "2025-03-14  10:00:00",
    ),
    *(
        "2025-03-14 10:00:00.1234567",
        "2025-03-14 10:00:00.",
        "2025-03-14 10:00:00+0530",
        "2025-03-14 10:00:00+25:00",
    ),
    *(
        "2025-03-14t10:00:00",
        "\xa02025-03-14 10:00:00",
        "0000-01-01 00:00:00",
        "sample_time",
        "",
        None,
    ),
]

EDGE_CASE_NUMBERS = [
    *(
        ".5",
        "5.",
        "+8e+03",
        " -1E-2\t",
        "1e999",
        "1e-999",
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "1f",
        "0x1p3",
        "1,5",
    ),
    *("1.2.3", "8 MB", "45%", "١٢", "1_000", ".", "-", "e5", '"7"', "", None),
]


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MONDAY``, the start of the dataset's first week."""
    return MONDAY + timedelta(seconds=seconds)


def _generate_views(rng: random.Random) -> list[tuple[int, float, str | None]]:
    views = [(1, SECONDS_PER_DAY, rng.choice(EDGE_CASE_DOMAINS)) for _ in range(320)]
    event_seconds = SECONDS_PER_DAY - 4_000
    for _ in range(260):
        event_seconds += rng.choice([0, 0, 1, 2.5, 7, 30, 200])
        views.append((1, event_seconds, rng.choice(EDGE_CASE_DOMAINS[:8] + [None])))
    for device in range(1, 7):
        for day in range(2, 12):
            for hour, domain in DOMAIN_BY_HOUR.items():
                event_seconds = (
                    day * SECONDS_PER_DAY
                    + hour * 3_600
                    + rng.choice([0, 0, 600, 1_790])
                )
                for _ in range(rng.randint(1, 4) + (8 if hour == 9 else 0)):
                    views.append(
                        (
                            device,
                            event_seconds,
                            (
                                domain
                                if rng.random() < 0.8
                                else rng.choice(EDGE_CASE_DOMAINS)
                            ),
                        )
                    )
                    event_seconds += rng.choice([0, 3, 20.25, 61, 400])
    views += [
        (7, seconds, "news.example")
        for seconds in (0, 900, 1_800.000001, 2_700, 3_599.999999, 9_000, 9_000)
    ]
    views += [
        (9, 500, None),
        (9, 5_000, "wide.example"),
        (9, 5_001, "high.example"),
        (10, 42, "news.example"),
    ]
    epoch_offset = -MONDAY.timestamp()
    return views + [
        (-11, epoch_offset + seconds, "code.example")
        for seconds in (-SECONDS_PER_DAY - 1, -901, -1, 0.5, 2_000)
    ]


def _generate_feeds(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    history, samples = [], []
    for device, seconds, domain in _generate_views(rng):
        url = (
            rng.choice(EDGE_CASE_URLS)
            if rng.random() < 0.15
            else f"https://{domain}/{rng.randint(1, 9)}"
        )
        title = rng.choice(["Title", "title", "", None])
        visit_count = rng.choice([1, 7, None])
        view = (device, at(seconds), url, title, domain, visit_count)
        for _ in range(rng.choices([1, 2, 3], [20, 2, 1])[0]):
            history.append(
                (
                    *view,
                    at(
                        max(seconds, 0)
                        + rng.choices([1, 9 * SECONDS_PER_DAY], [5, 1])[0]
                    ),
                )
            )
        for offset in rng.choices(
            [-5.000001, -5, -2, -2, 0, 0, 2, 2, 5, 5.000001], k=0 if device == 7 else 2
        ):
            used_mb = (
                2_000 + seconds % SECONDS_PER_DAY / 20 + rng.randint(0, 3_000) / 10
            )
            usage_percent = rng.choices(
                [int(used_mb / 8.192) / 10, -1.0, 100.0, 140.5, 75.0], [60, 1, 1, 1, 1]
            )[0]
            metrics = (
                8_192.0,
                used_mb,
                8_192 - used_mb - rng.choices([0, 100, 900], [30, 1, 1])[0],
                usage_percent,
            )
            arrival_delay = rng.choices([1, 9 * SECONDS_PER_DAY], [5, 1])[0]
            samples.append(
                (
                    device,
                    at(seconds + offset),
                    *metrics,
                    at(max(seconds, 0) + arrival_delay),
                )
            )
    samples.append((8, at(0), 8_192.0, 1.0, 8_191.0, 0.0, at(0)))

    def assign_random_ids(rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(
                rng.sample(range(-99, 10**6), len(rows)), rows, strict=True
            )
        ]

    return assign_random_ids(history), assign_random_ids(samples)


def _generate_exports(
    history: list[tuple], rng: random.Random
) -> tuple[list[tuple], list[tuple]]:
    visits, urls, url_ids = [], [], {}
    for (
        event_id,
        device,
        event_time,
        url,
        title,
        _,
        visit_count,
        received_at,
    ) in history:
        if (device, url) not in url_ids:
            url_ids[device, url] = len(url_ids)
            for day in rng.sample(
                range(20), rng.choices([0, 1, 2, 3], [1, 10, 5, 2])[0]
            ):
                urls.append(
                    (
                        url_ids[device, url],
                        url if rng.random() < 0.9 else None,
                        title,
                        visit_count,
                        at(day * SECONDS_PER_DAY),
                    )
                )
        webkit_micros = (event_time - datetime(1601, 1, 1, tzinfo=UTC)) // timedelta(
            microseconds=1
        )
        visits.append(
            (event_id, device, url_ids[device, url], webkit_micros, received_at)
        )
        if rng.random() < 0.1:
            corrected_micros = rng.choice(
                [webkit_micros + 1, webkit_micros + 1, 0, -(2**63), 2**63 - 1]
            )
            visits.append(
                (
                    event_id,
                    device,
                    rng.randrange(len(url_ids)),
                    corrected_micros,
                    at(30 * SECONDS_PER_DAY),
                )
            )
    return visits + visits[::7], urls + urls[::7]


def _log(samples: list[tuple], rng: random.Random) -> list[tuple]:
    formats = [
        "%Y-%m-%d %H:%M:%S.%f",
        "%Y/%m/%dT%H:%M:%S.%fZ",
        " %m/%d/%Y %H:%M:%S.%f+00:00 ",
    ]
    lines = [
        (device, time.strftime(rng.choice(formats)), *map(str, metrics))
        for _, device, time, *metrics, _ in samples
    ]
    lines += [(12, time, "1", "1", "1", "1") for time in EDGE_CASE_TIMESTAMPS]
    lines += [
        (13, EDGE_CASE_TIMESTAMPS[0], *rng.sample([number, "1", "1", "1"], 4))
        for number in EDGE_CASE_NUMBERS
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    categories = [
        "News",
        "Work",
        "Social Media",
        "social media",
        " News",
        "Retired",
        None,
    ]
    forecasts = []
    for forecast_id in range(400):
        device = rng.choice([1, 1, 1, 2, 3, 4, 7, 7, 9, 99])
        issued_seconds = (
            SECONDS_PER_DAY
            if forecast_id < 80
            else rng.randrange(-1, 13) * SECONDS_PER_DAY
            + rng.choice([9, 13, 22, 23]) * 3_600
        )
        features = {
            name: rng.choice([-5.0, 12.5, 3_000.0, None])
            for name in schemas.SERVED_FEATURES
        }
        category = rng.choice(categories)
        confidence = rng.choice([0.0, 0.25, 0.7, 1.0, None])
        outputs = category, confidence, rng.choice([features] * 4 + [None])
        forecasts.append(
            (
                forecast_id,
                device,
                at(issued_seconds),
                rng.choice(["v1", "V1", "v2"]),
                *outputs,
            )
        )
    return forecasts + forecasts[::5]


def _generate_requests() -> list[tuple]:
    valid = ["Work", "News", "Social Media", "Work", "News"]
    sequences = [
        valid,
        valid,
        valid[::-1],
        None,
        [],
        valid[:4],
        valid * 2,
        [*valid[:4], None],
        [*valid[:4], "news"],
    ]
    return [
        (request_id, at(0), categories)
        for request_id, categories in enumerate(sequences)
    ]


def _generate_segment_model(rng: random.Random) -> list[tuple]:
    """Generate segment model rows that cover edge cases.

    Segment 12 is missing a feature, 40 duplicates 3, 77 has no valid rows, and some scales are 0.
    """

    def generate_feature_params(features: tuple[str, ...]) -> list[tuple]:
        scales = {
            name: 900.0 if name.endswith(("_mb", "_seconds")) else 20.0
            for name in features
        }
        scales["is_weekend"] = 0.0
        return [
            (name, 4_500.0 * name.endswith("_mb"), scales[name], rng.uniform(-1, 1))
            for name in features
        ]

    params_a = generate_feature_params(SEGMENT_FEATURES)
    params_b = generate_feature_params(SEGMENT_FEATURES)
    segments = {
        3: params_a,
        40: params_a,
        5: params_b,
        12: generate_feature_params(SEGMENT_FEATURES[:-1]),
        77: [("Event_Count", 0.0, 1.0, 0.0)],
    }
    return [(segment, *row) for segment, rows in segments.items() for row in rows]


def write_fleet(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    history, samples = _generate_feeds(rng)
    visits, urls = _generate_exports(history, rng)
    tables = {
        "browser_history": (history, schemas.BROWSER_HISTORY),
        "ram_usage": (samples, schemas.RAM_USAGE),
        "domain_category_map": (SITE_LIST, schemas.SITE_LIST),
        "history_visits": (visits, schemas.HISTORY_VISITS),
        "history_urls": (urls, schemas.HISTORY_URLS),
        "ram_log": (_log(samples, rng), schemas.RAM_LOG),
        "forecast_log": (_generate_forecasts(rng), schemas.FORECAST_LOG),
        "forecast_requests": (_generate_requests(), schemas.FORECAST_REQUESTS),
        "segment_model": (_generate_segment_model(rng), schemas.SEGMENT_MODEL),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
