"""Fake partner APIs, credentials and clock for the delivery tests. No network connections are opened."""

import json
import uuid
from dataclasses import dataclass, field
from pathlib import Path

CREDENTIALS = {"email": "dealer@partner.example", "password": "made-up"}


@dataclass
class FakeClock:
    """Clock whose ``sleep`` advances the time without blocking."""

    time: float = 1_750_000_000.0

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds


@dataclass
class ScriptedPartner:
    """Fake partner that replays scripted responses, then returns 200. Batches with a bad record always get 400."""

    answers: list = field(default_factory=list)
    bad_ids: tuple = ()
    logins: int = 0
    tokens: list = field(default_factory=list)

    def login(self, credentials):
        assert credentials == CREDENTIALS
        self.logins += 1
        return f"token-{self.logins}"

    def post(self, endpoint, batch_id, payload, token):
        self.tokens.append(token)
        if any(record["id"] in self.bad_ids for record in json.loads(payload)):
            return 400
        response = self.answers.pop(0) if self.answers else 200
        if isinstance(response, Exception):
            raise response
        return response


@dataclass
class RecordingPartner:
    """Fake partner that writes accepted payloads to disk so tests can inspect what the executors posted."""

    folder: Path
    answers_by_id: dict = field(default_factory=dict)

    def login(self, credentials):
        return "token"

    def post(self, endpoint, batch_id, payload, token):
        status_code = max(
            self.answers_by_id.get(record["id"], 200) for record in json.loads(payload)
        )
        if status_code == 200:
            (self.folder / f"{endpoint}-{uuid.uuid4()}.json").write_text(
                payload, encoding="utf-8"
            )
        return status_code

    def accepted(self, endpoint):
        return [
            record
            for file in self.folder.glob(f"{endpoint}-*.json")
            for record in json.loads(file.read_bytes())
        ]
