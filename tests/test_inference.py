"""Batch inference: prompt deduplication, failure isolation and caching across restarts.

All models and responses are test stubs.
"""

import io
import json
import uuid
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from shelfscout.inference.batch import (
    RESPONSE_CACHE_TABLE,
    batch_inference,
    live_response_source,
)
from shelfscout.inference.models import Model, chat_endpoint
from shelfscout.queries.snapshot import AS_OF
from tests.support.compare import assert_same_rows
from tests.support.tables import frame, rows_of


@pytest.fixture
def prompts(spark):
    return spark.range(120).selectExpr(
        "id", "'role' AS system_text", "string(id % 40) AS prompt"
    )


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def fickle_model(calls):
    def generate(system_text, prompt, sampling):
        calls.add(1)
        if prompt == "7":
            raise TimeoutError
        return None if prompt == "8" else uuid.uuid4().hex

    return Model("fickle", generate, calls_per_commit=2)


def test_each_distinct_prompt_is_sent_once_per_occasion(
    warehouse, prompts, fickle_model, calls
):
    results = rows_of(batch_inference(warehouse, prompts, fickle_model))
    assert (
        len(results),
        len({(row["prompt"], row["response"]) for row in results}),
    ) == (120, 40)
    assert {
        row["prompt"]: row["error_text"] for row in results if row["response"] is None
    } == {
        "7": "TimeoutError",
        "8": "the model returned NoneType, not text",
    }
    assert_same_rows(
        rows_of(batch_inference(warehouse, prompts, fickle_model)), results
    )
    assert calls.value == 40
    batch_inference(warehouse, prompts, fickle_model, occasion="next week")
    assert calls.value == 80


def test_restart_sends_only_uncached_prompts(
    warehouse, prompts, fickle_model, calls, monkeypatch
):
    commit = warehouse.commit

    def commit_then_fail(*changes):
        commit(*changes)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(warehouse, "commit", commit_then_fail)
        batch_inference(warehouse, prompts, fickle_model)
    assert 0 < warehouse.table(RESPONSE_CACHE_TABLE).count() == calls.value < 40
    assert batch_inference(warehouse, prompts, fickle_model).count() == 120
    assert calls.value == 40


def test_only_failed_prompts_are_retried(warehouse, prompts, calls, monkeypatch):
    def generate(attempt, system_text, prompt, sampling):
        calls.add(1)
        if attempt <= int(prompt) % 4:
            raise TimeoutError(f"attempt {attempt}")
        return f"attempt {attempt}"

    def run_inference(attempts):
        results = rows_of(
            batch_inference(warehouse, prompts, replace(model, attempts=attempts))
        )
        assert len(results) == 120
        return {
            (int(row["prompt"]) % 4, row["response"], row["error_text"])
            for row in results
        }

    delays = []
    monkeypatch.setattr("shelfscout.inference.batch.sleep", delays.append)
    model = Model(
        "slow", partial(generate, 1), pause=5, retry_with=partial(partial, generate)
    )
    successes = {(0, "attempt 1", None), (1, "attempt 2", None)}
    assert run_inference(2) == successes | {
        (2, None, "attempt 2"),
        (3, None, "attempt 2"),
    }
    assert calls.value == 40 + 30
    for _ in range(2):
        assert run_inference(3) == successes | {
            (2, "attempt 3", None),
            (3, None, "attempt 3"),
        }
    assert (calls.value, delays) == (40 + 30 + 20, [5, 10])


def test_concurrent_calls_preserve_order_and_replace_lone_surrogates():
    model = Model("echo", lambda system_text, prompt, sampling: prompt, concurrency=3)
    results = model.answer_all(["role"] * 3, ["a", "b\ud83d", "c"])
    assert results == [("a", None), ("b?", None), ("c", None)]


def test_chat_endpoint_sends_the_sampling_options(monkeypatch):
    def echo_request(request, timeout):
        payload = {"choices": [{"message": {"content": request.data.decode()}}]}
        return io.StringIO(json.dumps(payload))

    monkeypatch.setattr("urllib.request.urlopen", echo_request)
    response, _ = chat_endpoint("http://model.example/chat", "small").answer(
        "role", "question"
    )
    assert json.loads(response) == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "role"},
            {"role": "user", "content": "question"},
        ],
        "temperature": 0.3,
        "top_p": 0.9,
        "max_tokens": 1000,
    }


def test_live_responses_are_logged_once_per_day(spark, warehouse):
    products = frame(spark, "products", {"id": 1, "title": "Mug", "platform": "Etsy"})
    model = Model("steady", lambda system_text, prompt, sampling: "Score: 7")
    for hours in (0, 1, 24):
        now = AS_OF + timedelta(hours=hours)
        live_response_source(warehouse, model, lambda: now)(products, ["trend"])
    log = (
        warehouse.table("model_replies")
        .select("reply_id", "replied_at")
        .orderBy("reply_id")
    )
    assert log.collect() == [(1, AS_OF), (2, AS_OF + timedelta(days=1))]
