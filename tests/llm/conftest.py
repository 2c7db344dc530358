from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cohortloom.llm.tokenizer import DEFAULT_VOCABULARY, DocumentEncoder
from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return str(sample_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))


@pytest.fixture(scope="session")
def encoder(spark, tokenizer_dir) -> DocumentEncoder:
    return DocumentEncoder(spark)


@pytest.fixture
def cluttered(table):
    """Return a DataFrame factory that adds columns whose names collide with the operators' internal columns."""

    def create_df(schema: str, *rows: tuple):
        df = table(schema, *rows)
        return df.selectExpr(
            "*",
            *(
                f"'x' AS `{name}`"
                for name in CLASHING_COLUMNS
                if name not in df.columns
            ),
        )

    return create_df


@pytest.fixture
def documents(cluttered):
    return lambda *rows: cluttered("doc_id bigint, text string", *rows)
