"""Generate a small random snapshot with many ties, nulls, boundary values and malformed strings.

All data, including the deliberately corrupted JSON, is synthetic. Values are sampled from short
lists so that keys collide and gaps between events are often exactly 30 or 60 minutes.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import make_document, event, make_page, video, write_table

MEDIA = [
    "0000000007",
    "7",
    "aaaaaaaaaa",
    "Aaaaaaaaaa",
    "é/=%ü",
    "😀",
    "～",
    "zz",
    "silent",
]
VISITORS = [None, "", " ", "V1", "😀", "～", *(f"v{i}" for i in range(34))]
EVENT_KEYS = [None, "", "k1", "k2", "K2", "k3"]
PROGRESS = [None, 0, -0.0, 0.01, 0.010001, 0.1, 0.3, 0.7, 1, 1.5, -1]
COUNTRIES = [None, "", "NA", "DE", "de", " DE", "DE\n", "US", "FR"]
CHANNELS = [None, "", "Web", "web", "Web ", "Vidéo"]
DAYS = [
    date(2024, month, day)
    for month, day in [
        (1, 31),
        (2, 1),
        (2, 20),
        (2, 29),
        (3, 1),
        (3, 10),
        (3, 31),
        (4, 1),
    ]
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024",
    "2024-03-01",
    "2024-03-01 10:00:00",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00Z\n",
    "2024-03-01T10:00:00 Europe/Paris",
]
WRONG_TYPE_VALUES = [None, True, [], {"x": [1]}, 2.5]
MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "404",
    '"text"',
    "<html>",
    "{'media_id': 'zz'}",
    '{"a": 1} {}',
]


def write_edge_case_snapshot(snapshot_dir: Path, seed: int) -> Path:
    generator = _EdgeCaseGenerator(random.Random(seed))
    events = generator.events()
    tables = {
        "player_events": events,
        "raw_event_lines": generator.lines(events),
        "event_pages": generator.pages(),
        "media_documents": generator.documents(),
        "media_records": generator.records(),
        "tracked_media": [
            video(media_id, channel=generator.pick(CHANNELS)) for media_id in MEDIA[1:]
        ],
        "catalog_partitions": generator.partitions(),
    }
    for name, rows in tables.items():
        write_table(snapshot_dir, name, rows)
    return snapshot_dir


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def instant(self) -> datetime:
        midnight = datetime.fromordinal(self.pick(DAYS).toordinal())
        jitter = self.pick([0, 0, 0, 0, 1, -1])
        return midnight + timedelta(
            minutes=15 * self.chance.randrange(-6, 8), microseconds=jitter
        )

    def time_text(self, timestamp: datetime | None) -> str | None:
        if timestamp is None or self.chance.random() < 0.15:
            return self.pick(INVALID_TIMESTAMPS)
        suffix, offset_minutes = self.pick(
            [("Z", 0), ("", 0), ("+05:30", 330), ("-08:00", -480)]
        )
        return (timestamp + timedelta(minutes=offset_minutes)).isoformat() + suffix

    def sparse(self, **fields) -> dict:
        return {
            name: value for name, value in fields.items() if self.chance.random() < 0.93
        }

    def text(self, value, corruption_rate: float, indent: int | None = None) -> str:
        payload = json.dumps(
            value, indent=indent, ensure_ascii=self.pick([True, False])
        )
        if self.chance.random() >= corruption_rate:
            return self.pick([payload, payload, f" {payload} "])
        return self.pick(
            [payload[: self.chance.randrange(len(payload))], self.pick(MALFORMED_JSON)]
        )

    def event(self) -> dict:
        timestamp = self.instant()
        return event(
            self.pick(MEDIA[:-1]),
            self.pick(self.pick([VISITORS, VISITORS[:3]])),
            self.pick(EVENT_KEYS),
            self.pick(PROGRESS),
            timestamp if self.chance.random() < 0.95 else None,
            ip_address=self.pick(
                [None, *["gateway"] * 20, f"home{self.chance.randrange(250)}"]
            ),
            country=self.pick(self.pick([COUNTRIES, ["DE", "US"]])),
            event_date=timestamp.date() + timedelta(days=self.pick([0] * 12 + [1])),
        )

    def events(self) -> list[dict]:
        events = [self.event() for _ in range(2000)]
        duplicates = self.chance.sample(events, 100)
        progress_updates = [
            {**row, "watched_percent": self.pick(PROGRESS)} for row in events[:200]
        ]
        start = datetime(2024, 2, 29, 23, 59, 30)
        burst = [
            event("zz", "robot", f"load{i}", 0, start + timedelta(seconds=i // 2 * 5))
            for i in range(40)
        ]
        return events + duplicates + progress_updates + burst

    def lines(self, events: list[dict]) -> list[dict]:
        lines = []
        for line_id in range(700):
            source = self.pick([self.event(), self.pick(events[:80])])
            fields = {
                **source,
                "watched_percent": self.pick(
                    [source["watched_percent"], self.pick(PROGRESS)]
                ),
                "event_timestamp": self.time_text(source["event_timestamp"]),
                "event_date": "1999-01-01",
                self.pick(["extra", "Media_ID", "a.b"]): self.pick(WRONG_TYPE_VALUES),
            }
            value = self.pick([self.sparse(**fields)] * 30 + [{}, [fields]])
            lines.append(
                {
                    "line_id": line_id,
                    "folder_date": self.pick([source["event_date"], date(2024, 2, 20)]),
                    "landed_at": self.instant(),
                    "line": self.text(value, 0.1),
                }
            )
        return lines

    def api_event(self) -> dict:
        row = self.event()
        return self.sparse(
            visitor_key=row["visitor_id"],
            ip=row["ip_address"],
            country=row["country"],
            event_key=row["event_key"],
            percent_viewed=row["watched_percent"],
            received_at=self.time_text(row["event_timestamp"]),
            media_id="not this one",
        )

    def pages(self) -> list[dict]:
        pages = [
            make_page([], 100, "zz", date(2024, 4, 2)),
            make_page(None, 101, "zz", date(2024, 4, 3)),
        ]
        for run_id in range(18):
            start_date = [None, date(2024, 3, 31), date(2024, 4, 1)][run_id % 3]
            for media_id in self.chance.sample(MEDIA, 2):
                for page_no in self.pick([[1], [1, 2], [1, 2], [1, 3], [2]]):
                    api_events = [
                        self.api_event() for _ in range(self.pick([0, 7, 100, 101]))
                    ]
                    body = self.text(
                        self.pick([api_events] * 25 + [{"error": "busy"}]), 0.04
                    )
                    status = self.pick([200] * 50 + [500, None])
                    pages.append(
                        make_page(body, run_id, media_id, start_date, page_no, status)
                    )
        return pages

    def asset(self) -> dict:
        url = self.pick(
            [None, "a.bin", "a.BIN", "a.bin?v=2", "a.bin\n", "abin", "a.bin.bin"]
        )
        return self.sparse(url=url, type="original", file_size=self.pick([None, 2**40]))

    def documents(self) -> list[dict]:
        update_times = [self.instant() for _ in range(5)]
        documents = []
        for fetch_id in range(90):
            body = self.sparse(
                id=fetch_id,
                name=self.pick([None, "", f'Take "{fetch_id}"\n']),
                duration=self.pick([None, 0, 1800, 3600.0, 12.0]),
                created=self.time_text(self.instant()),
                updated=self.time_text(self.pick(update_times)),
                assets=self.pick(
                    [None, [], [self.asset()], [self.asset(), self.asset()]]
                ),
            )
            text = self.pick([self.text(body, 0.1, self.pick([None, 2]))] * 20 + [None])
            status = self.pick([200] * 10 + [404, None])
            fetched_at = self.pick(update_times)
            documents.append(
                make_document(fetch_id, text, self.pick(MEDIA[:-1]), status, fetched_at)
            )
        return documents

    def records(self) -> list[dict]:
        return [
            {
                "media_id": media_id,
                "id": self.pick([None, 2**40]),
                "name": self.pick([None, "", "Intro", "intro", 'Two\n"lines" 😀']),
                "url": self.pick([None, "", "a.bin"]),
                "channel": self.pick(CHANNELS),
                "duration": self.pick([None, 0.0, 1800.0, 3600.0, 9000.0, 12.0]),
                "created_at": self.time_text(self.instant() - timedelta(days=20)),
                "updated_at": self.time_text(self.instant()),
            }
            for media_id in MEDIA
            if media_id != "zz"
        ]

    def partitions(self) -> list[dict]:
        path_templates = [
            "curated/events/event_date={}/",
            "curated/events/event_date={}/",
            "curated/events/event_date={}",
            "curated/events/event_date=2024-01-31/",
            "curated/events/event_date=it's {}/",
            "curated/events/day={}/",
            "../staging/events/event_date={}/",
            "",
        ]
        days = [date(2023, 1, 1), *DAYS]
        return [
            {"event_date": day, "folder": template.format(day)}
            for day, template in zip(days, path_templates)
        ]
