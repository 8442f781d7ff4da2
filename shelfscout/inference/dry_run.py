"""Mock models for dry-running a job without paying for real calls.

Their responses are deterministic but meaningless. About one call in 13 fails, so that error
handling is exercised too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from shelfscout.inference.models import Model, SamplingParams
from shelfscout.inference.prompts import FACTS_SEPARATOR


def _build_dry_run_model(
    name: str, hash_fn: Callable[[bytes], int], responses: Sequence[str]
) -> Model:
    def generate(system_text: str, prompt: str, sampling: SamplingParams) -> str:
        facts_hash = hash_fn(prompt.partition(FACTS_SEPARATOR)[2].encode())
        if facts_hash % 13 == 0:
            raise RuntimeError("status 500")
        return responses[facts_hash % len(responses)]

    return Model(name, generate, calls_per_commit=1_000_000)


def with_simulated_timeouts(model: Model) -> Model:
    """Wrap a model to exercise retries: each prompt times out 0 to 3 times before reaching it."""

    def generate(
        attempt: int, system_text: str, prompt: str, sampling: SamplingParams
    ) -> str:
        if attempt <= len(prompt.partition(FACTS_SEPARATOR)[2].encode()) % 4:
            raise TimeoutError("timed out")
        return model.generate(system_text, prompt, sampling)

    return replace(
        model,
        name=f"slow-{model.name}",
        generate=partial(generate, 1),
        retry_with=lambda attempt: partial(generate, attempt),
    )


DRY_RUN_SCORER = _build_dry_run_model(
    "dry-run-scorer", len, [f"Score: {n}" for n in range(1, 11)]
)
DRY_RUN_ADVISER = _build_dry_run_model(
    "dry-run-adviser", sum, ["Highly Recommended", "Recommended", "Caution", "Avoid"]
)
