"""Small edge-case tables for tests. All data is synthetic, including the corrupt bytes."""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import hash_token

START = datetime(2025, 3, 8, 22, tzinfo=timezone.utc)
WORD_WEIGHTS = {
    "good": 1.5,
    "great": 3.0,
    "bad": -1.5,
    "awful": -3.0,
    "żółć": 0.5,
    "never": 0.0,
}

_WORDS = [
    *WORD_WEIGHTS,
    *"BAD Great! the parcel a x_1 ЗАРЯД e\u0301te\u0301 👍".split(),
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u3000",
    'said "no", twice\\',
    "two\nlines",
    "#1 \ufffd",
    "\xa0bad\x85",
]
_CUSTOMERS = ["C000"] * 6 + [
    "C001",
    "c001",
    "C013",
    "C017",
    "C114",
    "C215",
    "",
    " ",
    None,
]
_CHANNELS = ["app", "app", "web", "Web", "", None]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025-02-30T00:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09T10:00:60Z",
    "2025-03-09T10:00:00.1234567Z",
    "2025-03-09T10:00:00Z\n",
    "1969-12-31T23:59:59.5Z",
    "2026-03-09 02:30:00",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[{}]",
    b"7",
    b"{",
    b'{"event_id": "e1", "metadata": {"a"',
    b"\x8b\xff",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = {
    "record_id": "int64",
    "topic_shard": "int32",
    "topic_offset": "int64",
    "appended_at": _TIMESTAMP_TYPE,
    "value": "binary",
}
_TABLE_SCHEMAS = {
    "corpus_lines": {"line_id": "int64", "corpus_file": "string", "value": "binary"},
    "review_files": {"file_id": "int64", "file_name": "string", "content": "string"},
    "review_rows": {"row_id": "int64"}
    | dict.fromkeys(["text", "label", "customer_id", "channel"], "string"),
    "reviews_raw": _RECORD_SCHEMA,
    "reviews_enriched": _RECORD_SCHEMA,
    "stored_reviews": {"store_id": "int64", "stored_at": _TIMESTAMP_TYPE}
    | dict.fromkeys(
        ["event_id", "customer_id", "text", "channel", "timestamp_utc"], "string"
    )
    | {"metadata": pa.map_(pa.string(), pa.string()), "sentiment_label": "string"}
    | {"sentiment_score": "int32", "confidence": "double", "model_version": "string"},
    "predict_requests": {
        "request_id": "int64",
        "received_at": _TIMESTAMP_TYPE,
        "body": "string",
    },
    "churn_labels": {"customer_id": "string", "cohort": "string", "churned": "bool"},
    "model_bundles": {
        "model_version": "string",
        "classifier": "string",
        "num_features": "int32",
    }
    | dict.fromkeys(["intercept", "pos_threshold", "neg_threshold"], "double")
    | {"valid_from": _TIMESTAMP_TYPE},
    "model_weights": {
        "model_version": "string",
        "bucket_no": "int32",
        "weight": "double",
    },
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    schema = pa.schema(_TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir`. Tables missing from `tables` are written empty."""
    for name in _TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


class _TestDataGenerator(random.Random):
    def text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(_EDGE_CASE_TEXTS)
        return " ".join(self.choices(_WORDS, k=self.randint(1, 7)))

    def instant(self) -> datetime:
        """Return a coarse timestamp, so ties and exact 10/30-minute or 30-day gaps are common."""
        return START + timedelta(
            days=self.choice([0, 0, 0, 0, 1, 7, 8, 30]),
            minutes=10 * self.randrange(16),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def event(self) -> dict:
        event_time = self.instant()
        timestamp_strings = [
            event_time.isoformat(),
            event_time.isoformat().replace("+00:00", "Z"),
            event_time.replace(tzinfo=None).isoformat(" "),
            event_time.astimezone(timezone(-timedelta(minutes=30))).isoformat(),
            event_time.astimezone(timezone(timedelta(hours=20))).isoformat(),
        ]
        return {
            "event_id": self.choice(
                [None, "", "hot", "hot", *[f"e{self.randrange(200)}"] * 8]
            ),
            "customer_id": self.choice(_CUSTOMERS),
            "text": self.text(),
            "channel": self.choice(_CHANNELS),
            "timestamp_utc": self.choice(
                _EDGE_CASE_TIMESTAMPS if self.random() < 0.15 else timestamp_strings
            ),
            "metadata": self.choice(
                [None, {}, {"a": "1", "b": None}, {"a": "2", "": ""}]
            ),
        }

    def prediction(self) -> dict:
        score = self.choice([-1, -1, -1, 0, 1, 1])
        label = ["negative", "neutral", "positive"][score + 1]
        scored = (
            label,
            score,
            self.choice([0.55, 0.6, 0.8, 0.9, 1.0]),
            self.choice(["a", "b"]),
        )
        values = ("neutral", 0, 0.0, "error") if self.random() < 0.3 else scored
        field_names = [
            "sentiment_label",
            "sentiment_score",
            "confidence",
            "model_version",
        ]
        return dict(zip(field_names, values, strict=True))

    def record(self, index: int, fields: dict, overrides: list[dict]) -> tuple:
        payload = {
            k: v for k, v in fields.items() if v is not None or self.random() < 0.5
        }
        if self.random() < 0.25:
            payload |= self.choice(overrides)
        value = (
            _MALFORMED_PAYLOADS[index]
            if index < len(_MALFORMED_PAYLOADS)
            else json.dumps(payload).encode()
        )
        return 1000 - 7 * index, index % 3, index // 3, self.instant(), value

    def corpus_line(self) -> bytes:
        label_prefixes = ["__label__1 ", "__label__2 "] * 4
        label_prefixes += ["\t__label__2", "__label__10 ", "__LABEL__1", ""]
        line = self.choice(label_prefixes) + (self.text() or "").replace("\n", " ")
        position = self.randint(0, len(line))
        corrupt_bytes = self.choice([b""] * 6 + [b"\xff", b"\xe2\x80", b"\xed\xa0\x80"])
        return line[:position].encode() + corrupt_bytes + line[position:].encode()

    def csv_file(self) -> str:
        column_names = ["text", "customer_id", "channel", "label", "Text"]
        header = self.sample(column_names, self.randint(1, 5))
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            event = self.event()
            fields = [event.get(name, "other") for name in header] + ["surplus"]
            writer.writerow(fields[: self.choice([0, 1, 9] + [len(header)] * 5)])
        csv_text = buffer.getvalue().removesuffix(self.choice(["", "\n"]))
        return csv_text.replace("\n", self.choice(["\n", "\r\n"]))


def _make_model_tables() -> dict[str, list[tuple]]:
    cutover = START + timedelta(days=1, hours=1)
    bundles = [
        (
            "hashing_sgd_3class_v1",
            "logistic",
            262144,
            0.125,
            None,
            None,
            cutover - timedelta(1),
        ),
        ("hashing_sgd_3class_v2", "logistic", 2**31 - 1, -0.25, 0.7, 0.4, cutover),
        ("crowded", "hinge", 7, 0.0, 0.4, 0.6, cutover),
        ("extreme", "hinge", 4096, 0.0, None, 0.1, START + timedelta(days=8)),
        ("weightless", "logistic", 1, 0.5, None, None, None),
    ]
    weights = {("unknown", 1): 1.0}
    for version, _, num_features, *_ in bundles[:-1]:
        scale = 4096 if version == "extreme" else 1
        weights |= {
            (version, hash_token(w, num_features)): x * scale
            for w, x in WORD_WEIGHTS.items()
        }
    return {
        "model_bundles": bundles,
        "model_weights": [(*key, x) for key, x in weights.items()],
    }


def make_synthetic_corpus() -> list[tuple]:
    """Build a corpus where one word determines the label, with noise words and edge-case lines."""
    gen = _TestDataGenerator(11)
    prefixes = ["__label__1 dreadful", "__label__2 SPLENDID"]
    lines = [
        f"{gen.choice(prefixes)}, {' '.join(gen.choices(_WORDS, k=4))}"
        for _ in range(300)
    ]
    values = [line.encode() for line in lines] + [gen.corpus_line() for _ in range(12)]
    return [(n, "train" if n % 4 else "test", value) for n, value in enumerate(values)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows, keyed by table name."""
    gen = _TestDataGenerator(7)
    raw_overrides = [
        {"event_id": 7, "Text": "awful"},
        {"text": {"z": [1, True], "a": "bad"}, "draft": False},
        {"metadata": "note", "weight": 0.5},
        {"metadata": [1], "timestamp_utc": 1741601358},
        {"metadata": {"n": 1, "device": {"size": [1, 2]}}, "é": None},
        {"event_id": "retried", "text": None},
        {"event_id": "retried", "text": ""},
    ]
    enriched_overrides = [
        {
            "sentiment_score": "-1",
            "churn_risk_score": "0.25",
            "churn_risk_label": "low",
        },
        {"sentiment_score": "unknown", "churn_risk_score": "1e3"},
        {"sentiment_score": 1.0, "churn_risk_score": 0.75, "churn_risk_label": "high"},
        {"churn_risk_score": True, "model_version": None},
    ]
    bodies = [
        None,
        "{",
        '"good"',
        "{}",
        '{"text": 4}',
        '{"Text": "good"}',
        '{"text": null}',
    ]
    bodies += [
        '{"text": "good", "event_id": 7}',
        '{"text": "", "customer_id": null, "x": 1}',
    ]
    bodies += [
        json.dumps({"text": gen.text(), "customer_id": "C001"}) for _ in range(20)
    ]
    requests = [(request_id, START, body) for request_id, body in enumerate(bodies)]
    contents = ["", "text\r\n", "\ufeffno,text\n1,good"] + [
        gen.csv_file() for _ in range(25)
    ]
    labels = ["negative", "positive", "Positive", None]
    return _make_model_tables() | {
        "corpus_lines": [
            (n, "train" if n % 4 else "test", gen.corpus_line()) for n in range(200)
        ],
        "review_files": [
            (n, "same name.csv", content) for n, content in enumerate(contents)
        ],
        "review_rows": [
            (n, gen.text(), *map(gen.choice, (labels, _CUSTOMERS, _CHANNELS)))
            for n in range(90)
        ],
        "reviews_raw": [gen.record(n, gen.event(), raw_overrides) for n in range(300)],
        "reviews_enriched": [
            gen.record(n, gen.event() | gen.prediction(), enriched_overrides)
            for n in range(200)
        ],
        "stored_reviews": [
            (
                500 - 3 * n,
                gen.instant(),
                *gen.event().values(),
                *gen.prediction().values(),
            )
            for n in range(400)
        ],
        "predict_requests": requests + requests[5:12],
        "churn_labels": [
            ("C000", "train", True),
            ("C000", "train", True),
            ("C001", "train", False),
            ("C013", "train", None),
            ("", "test", True),
            ("", "test", True),
            ("C017", "test", None),
            ("silent", "test", False),
            ("also silent", "test", True),
        ],
    }
