import base64
import os
from pathlib import Path

import pytest
import tiktoken

from hirefunnel.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe
from hirefunnel.llm.pre_tokens import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file()


@pytest.fixture(scope="session")
def expected_ids():
    """Return a tiktoken encode function with the same vocabulary, as an independent reference."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
