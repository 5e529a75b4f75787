from collections.abc import Callable

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from rental_lake.llm.tokens import get_default_vocabulary_path

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a full text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
