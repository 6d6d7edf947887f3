"""Training tokenizer fixtures shared by the token file, packing and pipeline tests."""

from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from baseload.llm import queries


@pytest.fixture(scope="session")
def training_tokenizer() -> str:
    return queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def true_ids(training_tokenizer: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes the full text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(training_tokenizer)
    return cache(
        lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )
