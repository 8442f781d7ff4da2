"""The language model interface and its built-in implementations."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial


@dataclass(frozen=True)
class SamplingParams:
    """The sampling options sent with every prompt."""

    temperature: float = 0.3
    top_p: float = 0.9
    max_tokens: int = 1000


GenerateFn = Callable[[str, str, SamplingParams], str]


@dataclass(frozen=True)
class Model:
    """A language model, backed by any function that returns a response or raises.

    ``generate(system_text, prompt, sampling)`` runs on the executors. ``name`` identifies the
    model in stored responses. ``concurrency`` is the number of in-flight calls per task, for
    network-bound models. ``calls_per_commit`` is the number of calls a task makes before its
    responses are committed, which bounds the work it can lose in a crash.

    A failed prompt is retried, up to ``attempts`` attempts in total. Retry rounds use exponential
    backoff: the first starts after ``pause`` seconds, and the delay doubles for each later one.
    ``retry_with(attempt)`` may supply another function for retries, e.g. with a longer timeout.
    """

    name: str
    generate: GenerateFn
    sampling: SamplingParams = field(default_factory=SamplingParams)
    concurrency: int = 1
    calls_per_commit: int = 2000
    attempts: int = 1
    pause: float = 0
    retry_with: Callable[[int], GenerateFn] | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError(
                f"A model needs at least one attempt, not {self.attempts}."
            )

    def at_attempt(self, attempt: int) -> Model:
        """Return the model to use for the given attempt (1-based)."""
        if attempt == 1 or self.retry_with is None:
            return self
        return replace(self, generate=self.retry_with(attempt))

    def answer(self, system_text: str, prompt: str) -> tuple[str | None, str | None]:
        """Call the model and return ``(response, error)``, exactly one of which is None."""
        try:
            response = self.generate(system_text, prompt, self.sampling)
            if not isinstance(response, str):
                raise TypeError(
                    f"the model returned {type(response).__name__}, not text"
                )
        except Exception as error:
            return None, _replace_lone_surrogates(str(error) or type(error).__name__)
        return _replace_lone_surrogates(response), None

    def answer_all(
        self, system_texts: Sequence[str], prompts: Sequence[str]
    ) -> list[tuple[str | None, str | None]]:
        """Call ``answer`` for each prompt and return the results in input order."""
        if self.concurrency == 1:
            return list(map(self.answer, system_texts, prompts))
        with ThreadPoolExecutor(self.concurrency) as pool:
            return list(pool.map(self.answer, system_texts, prompts))


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which can occur when a response is truncated mid-character."""
    return text.encode(errors="replace").decode()


def chat_endpoint(
    url: str,
    name: str,
    timeout: float = 30,
    concurrency: int = 4,
    attempts: int = 3,
    pause: float = 10,
) -> Model:
    """Build a model that calls the chat-completions HTTP API offered by most model servers.

    The n-th attempt at a prompt times out after n times ``timeout`` seconds.
    """

    def generate(
        attempt: int, system_text: str, prompt: str, sampling: SamplingParams
    ) -> str:
        messages = [
            {"role": "system", "content": system_text},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps(
            {"model": name, "messages": messages, **vars(sampling)}
        ).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=attempt * timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return Model(
        name,
        partial(generate, 1),
        concurrency=concurrency,
        attempts=attempts,
        pause=pause,
        retry_with=lambda attempt: partial(generate, attempt),
    )
