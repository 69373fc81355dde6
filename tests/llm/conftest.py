from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from streamgauge.llm.bpe import BytePairCodec
from streamgauge.llm.jobs import VOCABULARY_FILE, load_standard_codec


@pytest.fixture(scope="session")
def codec(spark: SparkSession) -> BytePairCodec:
    return load_standard_codec(spark)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Reference tokenizer with the same vocabulary, whose token ids the codec must match."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
