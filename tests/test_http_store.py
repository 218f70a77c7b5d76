"""Tests for the requests that ``HttpStore`` sends, using a fake connection."""

import io
import json
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest

from eventferry.sources.stores import HttpStore, PasswordLogin

# Dummy token for tests.
TOKEN = "not-a-real-token"
STORE = HttpStore(
    "https://store.example/v1/acct/", {"X-Auth-Token": TOKEN}, backoff_seconds=0
)


class FakeConnection:
    """Replay one canned response per request: a status, a JSON list or an exception to raise."""

    def __init__(self, responses):
        self.answers = list(responses)
        self.requests = []

    def request(self, method, path, body, headers):
        self.requests.append((method, path, body.read(), headers))

    def getresponse(self):
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        if isinstance(response, list):
            return SimpleNamespace(status=200, read=json.dumps(response).encode)
        return SimpleNamespace(status=response, reason="", read=bytes)

    def close(self):
        pass


@pytest.fixture
def put(monkeypatch):
    def put_object(connection):
        monkeypatch.setattr(HttpStore, "open_connection", lambda _: connection)
        with STORE.connect("landing") as send:
            send("정 1%#.json", io.BytesIO(b"\xff{}"), 3)
        return connection.requests

    return put_object


def test_put_url_encodes_name_and_sends_auth_token(put):
    headers = {"X-Auth-Token": TOKEN, "Content-Length": "3"}
    path = "/v1/acct/landing/%EC%A0%95%201%25%23.json"
    assert put(FakeConnection([201])) == [("PUT", path, b"\xff{}", headers)]


def test_transient_errors_are_retried_with_full_body(put):
    requests = put(FakeConnection([503, ConnectionResetError(), 429, 201]))
    assert [body for _, _, body, _ in requests] == [b"\xff{}"] * 4


@pytest.mark.parametrize("answers", [[401], [307], [500] * 4])
def test_raises_on_non_retryable_status_or_exhausted_retries(put, answers):
    connection = FakeConnection(answers)
    with pytest.raises(OSError, match=f"HTTP {answers[0]}"):
        put(connection)
    assert len(connection.requests) == len(answers)


def test_store_parses_url_and_omits_token_from_repr():
    connection = STORE.open_connection()
    assert (connection.host, connection.port) == ("store.example", 443)
    assert TOKEN not in repr(STORE)
    with pytest.raises(ValueError):
        HttpStore("store.example")


def test_container_listing_is_paginated(monkeypatch):
    def make_page(*names):
        timestamp = "2025-03-01T10:00:00.250000"
        return [
            {"name": name, "bytes": 2, "hash": "e", "last_modified": timestamp}
            for name in names
        ]

    connection = FakeConnection([make_page("a", "b&+"), 503, make_page("c"), 204])
    monkeypatch.setattr(HttpStore, "open_connection", lambda _: connection)
    metadata = ("landing", 2, "e", datetime(2025, 3, 1, 10, 0, 0, 250_000))
    assert list(STORE.objects("landing")) == [
        (name, *metadata) for name in ("a", "b&+", "c")
    ]
    markers = [
        path.partition("?format=json&marker=")[2]
        for _, path, _, _ in connection.requests
    ]
    assert markers == ["", "b%26%2B", "b%26%2B", "c"]


def test_tasks_receive_fresh_token_without_password(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.get_method(), request.full_url, json.loads(request.data))
        )
        return io.BytesIO(
            json.dumps({"access": {"token": {"id": str(len(requests))}}}).encode()
        )

    monkeypatch.setattr("eventferry.sources.stores.urlopen", fake_urlopen)
    # Dummy credentials for this test.
    login = PasswordLogin(
        "https://identity.example/v2.0/", "tenant", "user", "not-a-password"
    )
    store = replace(STORE, headers={}, login=login)
    task_stores = [store.for_tasks(str) for _ in range(2)]
    assert [
        (task_store.login, task_store.headers["X-Auth-Token"])
        for task_store in task_stores
    ] == [
        (None, "1"),
        (None, "2"),
    ]
    credentials = {"username": "user", "password": "not-a-password"}
    body = {"auth": {"tenantId": "tenant", "passwordCredentials": credentials}}
    assert requests[0] == ("POST", "https://identity.example/v2.0/tokens", body)
    assert login.password not in repr(store)
